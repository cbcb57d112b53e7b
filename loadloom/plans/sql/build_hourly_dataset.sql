WITH $study_readings, $slots, $weather
SELECT *
FROM (
    SELECT zone_id, date_trunc('hour', s.utc_timestamp) AS utc_timestamp, s.utc_timestamp::DATE AS day,
           avg(hour(s.utc_timestamp) + minute(s.utc_timestamp) / 60) AS hour_minute, avg(load_actual) AS load_actual
    FROM slots s
    GROUP BY 1, 2, 3
)
LEFT JOIN weather USING (zone_id, utc_timestamp)
