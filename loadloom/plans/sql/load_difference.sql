WITH $readings, $points
SELECT zone_id, utc_timestamp, load_actual,
       load_actual - lag(load_actual) OVER (PARTITION BY zone_id ORDER BY pos) AS diff_load_actual
FROM points
