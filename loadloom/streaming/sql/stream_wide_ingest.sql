WITH $wide_lines, $wide_cells
SELECT *, utc_timestamp::DATE AS day
FROM country_loads
