WITH $wide_lines, $wide_cells, $trimmed_loads,
hours AS (
    SELECT dataset_id, country, shifted::DATE AS day, hour(shifted)::INT AS hour, sum(load_actual) AS load_actual
    FROM (SELECT *, if(country = 'LU', utc_timestamp - INTERVAL 1 HOUR, utc_timestamp) AS shifted FROM trimmed_loads)
    GROUP BY ALL
),
means AS (
    SELECT dataset_id, country, hour, count(*) AS days,
           round_even(round(avg(load_actual) * 100, 6), 0) / 100 AS mean_load
    FROM (SELECT * FROM hours QUALIFY count(load_actual) OVER (PARTITION BY dataset_id, country, day) = 24)
    GROUP BY ALL
)
SELECT *, (mean_load - min(mean_load) OVER shape)
          / nullif(max(mean_load) OVER shape - min(mean_load) OVER shape, 0) AS value
FROM means
WINDOW shape AS (PARTITION BY dataset_id, country)
