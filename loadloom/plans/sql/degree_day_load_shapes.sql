WITH $study_readings, $slots, $weather, $regime_hours,
means AS (
    SELECT zone_id, hdd, cdd, hour, count(*) AS days,
           round_even(round(avg(load_actual) * 100, 6), 0) / 100 AS mean_load
    FROM regime_hours
    GROUP BY ALL
)
SELECT *, (mean_load - min(mean_load) OVER shape)
          / nullif(max(mean_load) OVER shape - min(mean_load) OVER shape, 0) AS value
FROM means
WINDOW shape AS (PARTITION BY zone_id, hdd, cdd)
