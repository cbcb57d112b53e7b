WITH $readings, $slots,
lagged AS (
    SELECT zone_id, target AS utc_timestamp,
           avg(load_actual) FILTER (lag = 768 AND received_at <= target - INTERVAL 7 DAY) AS known_lag_768,
           avg(load_actual) FILTER (lag = 768) AS final_lag_768,
           avg(load_actual) FILTER (lag = 1344 AND received_at <= target - INTERVAL 7 DAY) AS known_lag_1344,
           avg(load_actual) FILTER (lag = 1344) AS final_lag_1344
    FROM (
        SELECT *, time_bucket(INTERVAL 15 MINUTE, utc_timestamp) + lag * INTERVAL 15 MINUTE AS target
        FROM (
            SELECT zone_id, utc_timestamp, load_actual, min(received_at) AS received_at, unnest([768, 1344]) AS lag
            FROM readings
            GROUP BY zone_id, utc_timestamp, load_actual
        )
    )
    GROUP BY zone_id, target
)
SELECT * EXCLUDE (load_actual, pos)
FROM slots
LEFT JOIN lagged USING (zone_id, utc_timestamp)
