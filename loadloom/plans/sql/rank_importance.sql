WITH $run_features
SELECT run_id, feature, importance, n, cum_imp,
       round_even(10000 * importance::HUGEINT / nullif(total, 0), 0) / 100 AS perc,
       round_even(10000 * cum_imp::HUGEINT / nullif(total, 0), 0) / 10000 AS imp_perc,
       100 * imp_perc AS cum_perc
FROM (
    SELECT *, row_number() OVER ranking::INT AS n, sum(importance) OVER ranking::BIGINT AS cum_imp
    FROM run_features
    WINDOW ranking AS (PARTITION BY run_id ORDER BY importance DESC, feature)
)
