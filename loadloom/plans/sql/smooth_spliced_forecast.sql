-- Terms more than 80 places back weigh less than 1e-24 and are left out.
WITH $readings, $slots, $forecasts,
known AS (SELECT * FROM forecasts WHERE load_forecast IS NOT NULL),
seams AS (
    SELECT zone_id, issued_at,
           unnest([
               min(utc_timestamp) - INTERVAL 15 MINUTE,
               max(utc_timestamp) + INTERVAL 15 MINUTE,
               max(utc_timestamp) + INTERVAL 30 MINUTE
           ]) AS utc_timestamp
    FROM known
    GROUP BY zone_id, issued_at
),
terms AS (
    SELECT zone_id, issued_at, utc_timestamp, 'forecast' AS origin, load_forecast AS spliced FROM known
    UNION ALL
    SELECT zone_id, issued_at, utc_timestamp, 'actual', load_actual
    FROM seams
    JOIN slot_loads USING (zone_id, utc_timestamp)
    WHERE load_actual IS NOT NULL
)
SELECT * EXCLUDE (recent),
       list_sum(list_transform(recent, lambda term, place: term * pow(2, place)))
       / (pow(2, len(recent) + 1) - 2) AS smoothed
FROM (
    SELECT *, list(spliced) OVER (PARTITION BY zone_id, issued_at ORDER BY utc_timestamp ROWS 80 PRECEDING) AS recent
    FROM terms
)
