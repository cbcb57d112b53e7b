WITH $readings, $points,
winners AS (
    SELECT *
    FROM load_corrections
    QUALIFY row_number() OVER (PARTITION BY zone_id, utc_timestamp ORDER BY issued_at DESC, correction_id DESC) = 1
)
SELECT zone_id, utc_timestamp,
       if(correction_id IS NULL, points.load_actual, if(isnan(winners.load_actual), NULL, winners.load_actual))
           AS load_actual,
       CASE WHEN correction_id IS NULL THEN 'kept' WHEN pos IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       correction_id, issued_at
FROM points
FULL JOIN winners USING (zone_id, utc_timestamp)
