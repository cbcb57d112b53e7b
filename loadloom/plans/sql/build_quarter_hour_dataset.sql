WITH $study_readings, $slots, $weather,
hours AS (SELECT * FROM weather WHERE utc_timestamp BETWEEN TIMESTAMP '2015-01-01' AND TIMESTAMP '2019-04-30'),
$fine_weather,
days AS (
    SELECT utc_timestamp::DATE AS weather_day,
           avg(temperature) AS mean_temp, max(temperature) AS max_temp, min(temperature) AS min_temp
    FROM weather
    GROUP BY ALL
)
SELECT zone_id, utc_timestamp, load_actual, temperature, radi_direct, radi_diffuse,
       mean_temp, max_temp, min_temp, hdd, cdd
FROM slots
LEFT JOIN fine_weather USING (zone_id, utc_timestamp)
LEFT JOIN days USING (weather_day)
