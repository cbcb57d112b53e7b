WITH $readings, $slots, $forecasts
SELECT zone_id, issued_at, utc_timestamp, load_actual, load_forecast, load_forecast - load_actual AS error
FROM (SELECT zone_id, issued_at, max(utc_timestamp)::DATE AS last_day FROM forecasts GROUP BY ALL)
JOIN slots USING (zone_id)
LEFT JOIN forecasts USING (zone_id, issued_at, utc_timestamp)
WHERE utc_timestamp::DATE BETWEEN last_day - 3 AND last_day
