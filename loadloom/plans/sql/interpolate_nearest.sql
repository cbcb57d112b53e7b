WITH $readings, $points, $anchored_points
SELECT zone_id, utc_timestamp, load_actual,
       CASE WHEN pos - p0 <= p1 - pos THEN v0 WHEN pos - p0 > p1 - pos THEN v1 END AS filled
FROM anchored_points
