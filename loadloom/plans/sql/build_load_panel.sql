WITH $wide_lines, $wide_cells, $trimmed_loads
SELECT dataset_id, country, utc_timestamp, load_actual, $calendar_columns
FROM trimmed_loads t
