-- Every measure cell of every wide line with a good timestamp.
wide_columns AS (
    SELECT 'load_wide' AS source, column_name FROM (DESCRIBE load_wide)
    UNION ALL
    SELECT 'weather_wide', column_name FROM (DESCRIBE weather_wide)
),
wide_cells AS (
    SELECT source, line, dataset_id, utc_timestamp,
           upper(column_name[:2]) AS country, column_name[4:] AS variable, value
    FROM (SELECT row_number() OVER () AS line, * FROM wide_lines WHERE utc_timestamp IS NOT NULL)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('^[a-z]{2}_')))
    JOIN wide_columns USING (source, column_name)
),
country_loads AS (
    SELECT DISTINCT dataset_id, country, utc_timestamp, value AS load_actual
    FROM wide_cells
    WHERE variable = 'load_actual_entsoe_transparency' AND country IN ('AT', 'BE', 'DE', 'HU', 'LU', 'NL')
)
