WITH $readings, $slots, $weather, hours AS (SELECT * FROM weather), $fine_weather
SELECT zone_id, utc_timestamp,
       avg(load_actual) OVER d AS d_mean_load_actual, stddev_samp(load_actual) OVER d AS d_std_load_actual,
       avg(temperature) OVER d AS d_mean_temperature, stddev_samp(temperature) OVER d AS d_std_temperature,
       avg(load_actual) OVER w AS w_mean_load_actual, stddev_samp(load_actual) OVER w AS w_std_load_actual,
       avg(temperature) OVER w AS w_mean_temperature, stddev_samp(temperature) OVER w AS w_std_temperature,
       avg(load_actual) OVER m AS m_mean_load_actual, stddev_samp(load_actual) OVER m AS m_std_load_actual,
       avg(temperature) OVER m AS m_mean_temperature, stddev_samp(temperature) OVER m AS m_std_temperature
FROM slots
LEFT JOIN fine_weather USING (zone_id, utc_timestamp)
WINDOW d AS (PARTITION BY utc_timestamp::DATE),
       w AS (PARTITION BY year(utc_timestamp), weekofyear(utc_timestamp)),
       m AS (PARTITION BY year(utc_timestamp), month(utc_timestamp))
