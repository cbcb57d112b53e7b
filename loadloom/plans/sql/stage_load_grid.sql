WITH $readings, $slots
SELECT zone_id, utc_timestamp, slots.load_actual, coalesce(pairs, 0) AS readings,
       year(utc_timestamp)::INT AS year, month(utc_timestamp)::INT AS month
FROM slots
LEFT JOIN slot_loads USING (zone_id, utc_timestamp)
