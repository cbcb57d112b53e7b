WITH $wide_lines, $wide_cells
SELECT dataset_id, utc_timestamp, country, variable, value, variable = 'load_actual_entsoe_transparency' AS is_load
FROM wide_cells
WHERE source = 'load_wide'
