WITH $readings
SELECT zone_id, utc_timestamp, load_actual, count(*) AS copies, min(received_at) AS first_received_at
FROM readings
GROUP BY ALL
