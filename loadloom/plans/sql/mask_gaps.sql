WITH $readings, $slots, $covered
SELECT zone_id, utc_timestamp, load_actual, if(masked, NULL, load_actual) AS to_impute, masked
FROM (
    SELECT *, coalesce(is_covered AND pos >= 2879, false) AS masked
    FROM slots
    LEFT JOIN covered USING (zone_id, utc_timestamp)
)
