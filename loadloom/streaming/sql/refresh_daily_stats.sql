WITH $readings, $slots
SELECT *
FROM (
    SELECT zone_id, utc_timestamp::DATE AS day,
           count(load_actual) AS known_slots, avg(load_actual) AS mean_load, stddev_samp(load_actual) AS std_load
    FROM slot_loads
    GROUP BY ALL
)
JOIN (
    SELECT zone_id, utc_timestamp::DATE AS day, max(received_at) AS last_received_at FROM readings GROUP BY ALL
) USING (zone_id, day)
