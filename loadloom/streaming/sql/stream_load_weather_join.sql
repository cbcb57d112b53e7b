WITH $readings, $weather
SELECT r.*, temperature, radi_direct, radi_diffuse
FROM (SELECT DISTINCT zone_id, utc_timestamp, load_actual FROM readings) r
LEFT JOIN weather w ON w.zone_id = r.zone_id AND w.utc_timestamp = date_trunc('hour', r.utc_timestamp)
