WITH $wide_lines,
times AS (
    SELECT source, dataset_id, utc_timestamp, sum(copies) AS lines, count(*) AS variants,
           floor(epoch(utc_timestamp) / if(source = 'load_wide', 900, 3600))::BIGINT AS step
    FROM (SELECT *, count(*) AS copies FROM wide_lines GROUP BY ALL)
    GROUP BY source, dataset_id, utc_timestamp
)
SELECT source, dataset_id, sum(lines)::BIGINT AS row_count,
       sum(if(utc_timestamp IS NULL, lines, 0))::BIGINT AS bad_timestamps,
       sum(if(utc_timestamp IS NULL, 0, lines - variants))::BIGINT AS repeated_rows,
       count(utc_timestamp) FILTER (variants > 1) AS conflicting_times,
       min(utc_timestamp) AS first_ts, max(utc_timestamp) AS last_ts,
       coalesce(max(step) - min(step) + 1 - count(DISTINCT step), 0) AS absent_steps
FROM times
GROUP BY source, dataset_id
