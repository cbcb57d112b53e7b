WITH $wide_lines, $wide_cells, $trimmed_loads
SELECT dataset_id, country, first_known_ts, min(utc_timestamp) AS common_start, max(utc_timestamp) AS last_ts,
       count(DISTINCT utc_timestamp) AS time_count,
       count(DISTINCT utc_timestamp) FILTER (load_actual IS NOT NULL) AS known_count,
       time_count / 96 AS days, time_count / 96 / 365 AS years
FROM trimmed_loads
GROUP BY dataset_id, country, first_known_ts
