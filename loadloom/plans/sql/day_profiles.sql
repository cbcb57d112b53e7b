WITH $readings, $slots
SELECT zone_id, day, $hour_columns
FROM (
    SELECT zone_id, day, list(total ORDER BY hour) AS hours
    FROM (
        SELECT zone_id, utc_timestamp::DATE AS day, hour(utc_timestamp) AS hour, sum(load_actual) AS total
        FROM slots
        GROUP BY ALL
    )
    GROUP BY zone_id, day
    HAVING count(total) = 24
)
