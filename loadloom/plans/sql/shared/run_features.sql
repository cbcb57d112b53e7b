-- Each run's summed importance per feature, and its total.
run_features AS (
    SELECT run_id, entry.feature AS feature, sum(entry.importance)::BIGINT AS importance,
           sum(sum(entry.importance)) OVER (PARTITION BY run_id) AS total
    FROM (SELECT run_id, unnest(importances) AS entry FROM model_runs)
    WHERE entry.feature IS NOT NULL AND entry.importance IS NOT NULL
    GROUP BY run_id, entry.feature
)
