WITH $readings
SELECT *, utc_timestamp::DATE AS day, hour(utc_timestamp)::INT AS hour, (isodow(utc_timestamp) >= 6)::INT AS is_weekend
FROM (
    SELECT zone_id, country, if(country = 'LU', utc_timestamp - INTERVAL 1 HOUR, utc_timestamp) AS utc_timestamp,
           load_actual
    FROM readings
    LEFT JOIN grid_zones USING (zone_id)
)
