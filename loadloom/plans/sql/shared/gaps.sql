-- The maximal runs of slots without load.
gaps AS (
    SELECT zone_id, min(utc_timestamp) AS start_ts, max(utc_timestamp) AS end_ts,
           min(pos) AS first_pos, max(pos) AS last_pos, count(*) AS length
    FROM (SELECT *, count(load_actual) OVER (PARTITION BY zone_id ORDER BY pos) AS known_before FROM slots)
    WHERE load_actual IS NULL
    GROUP BY zone_id, known_before
)
