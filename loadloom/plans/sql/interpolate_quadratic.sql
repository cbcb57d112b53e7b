WITH $readings, $points, $anchored_points
SELECT zone_id, utc_timestamp, load_actual,
       CASE WHEN p1 IS NULL OR p1 = p0 THEN v0
            WHEN p2 IS NULL THEN v0 + (v1 - v0) * (pos - p0) / (p1 - p0)
            ELSE v0 * (pos - p1) * (pos - p2) / ((p0 - p1) * (p0 - p2))
               + v1 * (pos - p0) * (pos - p2) / ((p1 - p0) * (p1 - p2))
               + v2 * (pos - p0) * (pos - p1) / ((p2 - p0) * (p2 - p1))
       END AS filled
FROM anchored_points
