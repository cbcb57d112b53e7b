-- The lines of both kinds of wide file, with bad timestamps and NaN as NULL.
wide_lines AS (
    SELECT source, dataset_id,
           CASE WHEN year(parsed) > 0 AND strftime(parsed, '%Y-%m-%dT%H:%M:%SZ') = utc_timestamp THEN parsed END
               AS utc_timestamp,
           if(isnan(COLUMNS('^[a-z]{2}_.*')), NULL, COLUMNS('^[a-z]{2}_.*')) AS "\0"
    FROM (
        SELECT *, try_strptime(utc_timestamp, '%Y-%m-%dT%H:%M:%SZ') AS parsed
        FROM (
            SELECT 'load_wide' AS source, * FROM load_wide
            UNION ALL BY NAME
            SELECT 'weather_wide' AS source, * FROM weather_wide
        )
    )
)
