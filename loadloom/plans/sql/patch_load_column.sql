WITH $readings, $slots, $filled_slots
SELECT zone_id, utc_timestamp, received_at, line AS load_actual, pos IS NOT NULL AS patched
FROM readings
LEFT JOIN filled_slots USING (zone_id, utc_timestamp)
