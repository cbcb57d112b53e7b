WITH $readings, $points, $anchored_points
SELECT zone_id, utc_timestamp, load_actual, if(p1 > p0, v0 + (v1 - v0) * (pos - p0) / (p1 - p0), v0) AS filled
FROM anchored_points
