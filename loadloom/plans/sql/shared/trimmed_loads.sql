-- Country loads from the time at which all of a dataset's countries have begun.
trimmed_loads AS (
    SELECT *
    FROM (
        SELECT *,
               min(utc_timestamp) FILTER (load_actual IS NOT NULL) OVER (PARTITION BY dataset_id, country)
                   AS first_known_ts
        FROM country_loads
    )
    QUALIFY coalesce(utc_timestamp >= max(first_known_ts) OVER (PARTITION BY dataset_id), true)
)
