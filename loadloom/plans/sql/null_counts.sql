WITH cells AS (
    SELECT zone_id, 'load_actual' AS variable, load_actual AS value FROM load_readings
    UNION ALL
    SELECT zone_id, variable, value
    FROM weather_readings UNPIVOT INCLUDE NULLS (value FOR variable IN (temperature, radi_direct, radi_diffuse))
)
SELECT coalesce(country, 'unknown') AS country, variable, count(*) AS row_count,
       count(*) FILTER (value IS NULL OR isnan(value)) AS missing,
       count(DISTINCT zone_id) FILTER (value IS NULL OR isnan(value)) AS zones_affected
FROM cells
LEFT JOIN grid_zones USING (zone_id)
GROUP BY 1, 2
