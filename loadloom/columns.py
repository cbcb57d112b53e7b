"""Column names and series keys shared across the library."""

TS = "utc_timestamp"
SLOT = "slot"
DAY = "day"
COUNTRY = "country"
LOAD = "load_actual"
TEMPERATURE = "temperature"
WEATHER_MEASURES = (TEMPERATURE, "radi_direct", "radi_diffuse")
DAILY_TEMPERATURES = ("mean_temp", "max_temp", "min_temp")

ZONE = ("zone_id",)
DATASET = ("dataset_id",)
DATASET_COUNTRY = (*DATASET, COUNTRY)
