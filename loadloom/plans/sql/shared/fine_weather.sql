-- The table "hours" at every quarter-hour: measures interpolated, the rest from the latest hour.
fine_times AS (
    SELECT zone_id,
           unnest(generate_series(min(utc_timestamp), max(utc_timestamp), INTERVAL 15 MINUTE)) AS utc_timestamp
    FROM hours
    GROUP BY zone_id
),
known_measures AS (
    SELECT zone_id, utc_timestamp, measure, value
    FROM hours UNPIVOT (value FOR measure IN (temperature, radi_direct, radi_diffuse))
),
fine_measures AS (
    SELECT t.*,
           a.value + coalesce((b.value - a.value) * epoch(t.utc_timestamp - a.utc_timestamp)
                              / nullif(epoch(b.utc_timestamp - a.utc_timestamp), 0), 0) AS value
    FROM (SELECT *, unnest(['temperature', 'radi_direct', 'radi_diffuse']) AS measure FROM fine_times) t
    ASOF LEFT JOIN known_measures a
        ON t.zone_id = a.zone_id AND t.measure = a.measure AND t.utc_timestamp >= a.utc_timestamp
    ASOF LEFT JOIN known_measures b
        ON t.zone_id = b.zone_id AND t.measure = b.measure AND t.utc_timestamp <= b.utc_timestamp
),
fine_weather AS (
    SELECT t.*, h.hdd, h.cdd, h.utc_timestamp::DATE AS weather_day
    FROM (
        SELECT zone_id, utc_timestamp,
               max(value) FILTER (measure = 'temperature') AS temperature,
               max(value) FILTER (measure = 'radi_direct') AS radi_direct,
               max(value) FILTER (measure = 'radi_diffuse') AS radi_diffuse
        FROM fine_measures
        GROUP BY zone_id, utc_timestamp
    ) t
    ASOF JOIN hours h ON t.zone_id = h.zone_id AND t.utc_timestamp >= h.utc_timestamp
)
