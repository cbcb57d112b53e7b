-- Every quarter-hour from a zone's first reading to its last, with its load and its position from 0.
slot_loads AS (
    SELECT zone_id, time_bucket(INTERVAL 15 MINUTE, utc_timestamp) AS utc_timestamp,
           avg(load_actual) AS load_actual, count(load_actual) AS pairs
    FROM (SELECT DISTINCT zone_id, utc_timestamp, load_actual FROM readings)
    GROUP BY 1, 2
),
slots AS (
    SELECT zone_id, utc_timestamp, load_actual,
           row_number() OVER (PARTITION BY zone_id ORDER BY utc_timestamp) - 1 AS pos
    FROM (
        SELECT zone_id,
               unnest(generate_series(min(utc_timestamp), max(utc_timestamp), INTERVAL 15 MINUTE)) AS utc_timestamp
        FROM slot_loads
        GROUP BY zone_id
    )
    LEFT JOIN slot_loads USING (zone_id, utc_timestamp)
)
