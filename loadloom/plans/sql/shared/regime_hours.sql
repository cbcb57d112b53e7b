-- The hours of the days that have load and weather throughout, all under the same flags.
regime_hours AS (
    SELECT zone_id, utc_timestamp::DATE AS day, hdd, cdd, hour(utc_timestamp)::INT AS hour, load_actual
    FROM (
        SELECT zone_id, date_trunc('hour', utc_timestamp) AS utc_timestamp, avg(load_actual) AS load_actual
        FROM slots
        GROUP BY 1, 2
    )
    JOIN weather USING (zone_id, utc_timestamp)
    QUALIFY count(load_actual) OVER (PARTITION BY zone_id, utc_timestamp::DATE, hdd, cdd) = 24
)
