WITH $readings, $slots, $typical_slots
SELECT zone_id, utc_timestamp, load_actual, coalesce(load_actual, profile) AS filled
FROM typical_slots
