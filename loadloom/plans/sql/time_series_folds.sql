WITH $readings, $points,
folds AS (
    SELECT *, n - (11 - fold) * test_rows AS train_rows
    FROM (
        SELECT zone_id, count(*) AS n, count(*) // 11 AS test_rows, unnest(range(1, 11))::INT AS fold
        FROM points
        GROUP BY zone_id
    )
    WHERE test_rows > 0
)
SELECT zone_id, fold, train_rows, test_rows,
       max(utc_timestamp) FILTER (pos < train_rows) AS train_end,
       min(utc_timestamp) FILTER (pos >= train_rows) AS test_start,
       max(utc_timestamp) FILTER (pos < train_rows + test_rows) AS test_end
FROM folds
JOIN points USING (zone_id)
GROUP BY ALL
