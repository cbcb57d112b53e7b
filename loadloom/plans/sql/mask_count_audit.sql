WITH $readings, $slots, $covered
SELECT zone_id, planned, planned - count(*) AS lost_to_overlap,
       count(*) FILTER (pos IS NULL) AS outside_series,
       count(*) FILTER (pos < 2879) AS protected,
       count(*) FILTER (pos >= 2879 AND load_actual IS NULL) AS already_missing,
       count(*) FILTER (pos >= 2879 AND load_actual IS NOT NULL) AS blanked
FROM covered
LEFT JOIN slots USING (zone_id, utc_timestamp)
JOIN (SELECT zone_id, sum(gap_size)::BIGINT AS planned FROM gap_masks GROUP BY zone_id) USING (zone_id)
GROUP BY zone_id, planned
