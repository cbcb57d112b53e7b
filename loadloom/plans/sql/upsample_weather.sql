WITH $weather, hours AS (SELECT * FROM weather), $fine_weather
SELECT * EXCLUDE (weather_day)
FROM fine_weather
