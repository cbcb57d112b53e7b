WITH $readings, $slots, $forecasts,
in_force AS (
    SELECT zone_id, utc_timestamp, arg_max(load_forecast, issued_at) AS predicted
    FROM forecasts
    WHERE load_forecast IS NOT NULL AND issued_at <= utc_timestamp
    GROUP BY ALL
)
SELECT zone_id, utc_timestamp::DATE AS day, count(*) AS scored, avg(abs(load_actual - predicted)) AS mae,
       avg(abs(load_actual - predicted) / greatest(abs(load_actual), 2.220446049250313e-16)) AS mape
FROM slot_loads
JOIN in_force USING (zone_id, utc_timestamp)
WHERE load_actual IS NOT NULL
GROUP BY ALL
