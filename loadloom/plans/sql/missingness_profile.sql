WITH $wide_lines, $wide_cells
SELECT source, dataset_id, country, variable, utc_timestamp::DATE AS day, count(*) AS row_count,
       count(*) - count(value) AS missing, (count(*) - count(value)) / count(*) AS missing_share
FROM wide_cells
GROUP BY ALL
