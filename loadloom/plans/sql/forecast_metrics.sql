WITH $readings, $slots, $forecasts
SELECT zone_id, issued_at, count(load_actual - load_forecast) AS scored, avg(abs(load_actual - load_forecast)) AS mae,
       avg(abs(load_actual - load_forecast) / greatest(abs(load_actual), 2.220446049250313e-16)) AS mape
FROM forecasts
LEFT JOIN slot_loads USING (zone_id, utc_timestamp)
GROUP BY ALL
