WITH $readings, $slots
SELECT zone_id, date_trunc('hour', utc_timestamp) AS hour_ts,
       count(load_actual)::INT AS known_slots, avg(load_actual) AS load_actual
FROM slot_loads
GROUP BY ALL
