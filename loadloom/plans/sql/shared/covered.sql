-- The distinct quarter-hours that masks cover.
covered AS (
    SELECT DISTINCT zone_id, start_ts + step * INTERVAL 15 MINUTE AS utc_timestamp, true AS is_covered
    FROM (SELECT *, unnest(range(gap_size)) AS step FROM gap_masks)
)
