WITH $readings, $slots, $gaps
SELECT zone_id, row_number() OVER (PARTITION BY zone_id ORDER BY start_ts) AS gap_id, * EXCLUDE (zone_id)
FROM gaps
