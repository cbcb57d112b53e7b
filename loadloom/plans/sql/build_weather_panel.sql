WITH $wide_lines, $wide_cells,
panel AS (
    SELECT dataset_id, country, utc_timestamp,
           max(value) FILTER (variable = 'temperature') AS temp,
           max(value) FILTER (variable = 'radiation_direct_horizontal') AS radiation_direct_horizontal,
           max(value) FILTER (variable = 'radiation_diffuse_horizontal') AS radiation_diffuse_horizontal,
           utc_timestamp::DATE AS day
    FROM wide_cells
    WHERE source = 'weather_wide' AND country IN ('AT', 'BE', 'DE', 'HU', 'LU', 'NL')
    GROUP BY line, dataset_id, country, utc_timestamp
)
SELECT *, avg(temp) OVER daily AS mean_temp, max(temp) OVER daily AS max_temp, min(temp) OVER daily AS min_temp,
       coalesce(temp < 15.5, false)::INT AS hdd, coalesce(temp > 15.5, false)::INT AS cdd
FROM panel
WINDOW daily AS (PARTITION BY dataset_id, day)
