-- The load feed within the study period, with NaN as NULL.
readings AS (
    SELECT zone_id, utc_timestamp, if(isnan(load_actual), NULL, load_actual) AS load_actual
    FROM load_readings
    WHERE utc_timestamp BETWEEN TIMESTAMP '2015-01-01' AND TIMESTAMP '2019-04-30'
)
