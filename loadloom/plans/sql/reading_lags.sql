WITH $readings, $points
SELECT zone_id, utc_timestamp, v AS load_actual,
       lag(v, 1) OVER s AS load_actual_lag_1,
       (lag(v, 2) OVER s + lag(v, 3) OVER s + lag(v, 4) OVER s) / 3 AS load_actual_1_rollmean_3,
       lag(v, 672) OVER s AS load_actual_lag_672,
       (lag(v, 673) OVER s + lag(v, 674) OVER s + lag(v, 675) OVER s) / 3 AS load_actual_672_rollmean_3,
       lag(v, 35712) OVER s AS load_actual_lag_35712,
       (lag(v, 35713) OVER s + lag(v, 35714) OVER s + lag(v, 35715) OVER s) / 3 AS load_actual_35712_rollmean_3
FROM (SELECT *, load_actual AS v FROM points)
WINDOW s AS (PARTITION BY zone_id ORDER BY pos)
