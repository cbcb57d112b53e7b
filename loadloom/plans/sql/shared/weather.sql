-- Weather per zone and hour that has rows, with its heating and cooling flags.
weather AS (
    SELECT *, coalesce(temperature < 15.5, false)::INT AS hdd, coalesce(temperature > 15.5, false)::INT AS cdd
    FROM (
        SELECT zone_id, utc_timestamp,
               avg(DISTINCT if(isnan(temperature), NULL, temperature)) AS temperature,
               avg(DISTINCT if(isnan(radi_direct), NULL, radi_direct)) AS radi_direct,
               avg(DISTINCT if(isnan(radi_diffuse), NULL, radi_diffuse)) AS radi_diffuse
        FROM weather_readings
        GROUP BY zone_id, utc_timestamp
    )
)
