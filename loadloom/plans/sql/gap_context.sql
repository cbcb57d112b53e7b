WITH $readings, $slots, $typical_slots, $mask_windows
SELECT mask_id, slot_offset, zone_id, utc_timestamp, load_actual, if(hidden, NULL, load_actual) AS to_impute
FROM mask_windows
