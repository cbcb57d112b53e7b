SELECT zone_id, date_trunc('hour', utc_timestamp) AS hour_ts, min(feed) AS only_in, count(*) AS row_count
FROM (
    SELECT zone_id, utc_timestamp, 'load' AS feed FROM load_readings
    UNION ALL
    SELECT zone_id, utc_timestamp, 'weather' FROM weather_readings
)
GROUP BY 1, 2
HAVING count(DISTINCT feed) = 1
