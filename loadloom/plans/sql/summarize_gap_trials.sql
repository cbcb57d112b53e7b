WITH $readings, $slots, $typical_slots, $mask_windows, $trial_errors,
summary AS (
    SELECT gap_size, method, count(*) AS trials,
           round_even(round(avg(mae) * 1000, 6), 0) / 1000 AS mae_mean,
           round_even(round(stddev_samp(mae) * 1000, 6), 0) / 1000 AS mae_std
    FROM (SELECT mask_id, gap_size, method, avg(error) AS mae FROM trial_errors GROUP BY ALL)
    WHERE method <> 'unseen_profile'
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY gap_size ORDER BY mae_mean, method)::INT AS method_rank
FROM summary
