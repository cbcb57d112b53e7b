-- One point per zone and exact time, with its position from 0.
points AS (
    SELECT zone_id, utc_timestamp, avg(DISTINCT load_actual) AS load_actual,
           row_number() OVER (PARTITION BY zone_id ORDER BY utc_timestamp) - 1 AS pos
    FROM readings
    GROUP BY zone_id, utc_timestamp
)
