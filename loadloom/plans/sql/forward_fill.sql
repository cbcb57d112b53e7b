WITH $readings, $points, $anchored_points
SELECT zone_id, utc_timestamp, load_actual, v0 AS filled, t0 AS source_ts
FROM anchored_points
