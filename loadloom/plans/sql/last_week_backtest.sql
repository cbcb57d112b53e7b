WITH $readings, $slots,
predicted AS (
    SELECT *, abs(load_actual - lag(load_actual, 672) OVER (PARTITION BY zone_id ORDER BY pos)) AS error,
           count(*) OVER (PARTITION BY zone_id) AS n
    FROM slots
)
SELECT zone_id, fold, min(utc_timestamp) AS test_start, count(error) AS scored, avg(error) AS mae,
       avg(error / greatest(abs(load_actual), 2.220446049250313e-16)) AS mape
FROM (SELECT *, unnest(range(1, 11))::INT AS fold FROM predicted)
WHERE pos >= n - (11 - fold) * (n // 11) AND pos < n - (10 - fold) * (n // 11)
GROUP BY ALL
