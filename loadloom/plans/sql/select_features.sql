WITH $run_features
SELECT zone_id, feature, run_id, importance, importance / total AS share
FROM (
    SELECT *
    FROM run_features
    JOIN model_runs USING (run_id)
    WHERE run_status = 'FINISHED' AND total > 0
    QUALIFY rank() OVER (PARTITION BY zone_id ORDER BY started_at DESC, run_id DESC) = 1
)
WHERE importance::HUGEINT * 500 >= total
