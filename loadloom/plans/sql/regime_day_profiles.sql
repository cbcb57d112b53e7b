WITH $readings, $slots, $weather, $regime_hours
SELECT zone_id, day, hdd, cdd, $hour_columns
FROM (SELECT zone_id, day, hdd, cdd, list(load_actual ORDER BY hour) AS hours FROM regime_hours GROUP BY ALL)
