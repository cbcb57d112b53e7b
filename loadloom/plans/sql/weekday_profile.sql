WITH $readings, $slots, $typical_slots
SELECT zone_id, (isodow(utc_timestamp) - 1)::INT AS weekday,
       hour(utc_timestamp) + minute(utc_timestamp) / 60 AS hour_minute,
       strftime(utc_timestamp, '%a') AS weekday_name, week_count AS known_slots, profile AS avg_load
FROM typical_slots
WHERE pos < 672
