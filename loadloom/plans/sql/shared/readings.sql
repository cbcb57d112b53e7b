-- The load feed with NaN as NULL.
readings AS (
    SELECT zone_id, utc_timestamp, if(isnan(load_actual), NULL, load_actual) AS load_actual, received_at
    FROM load_readings
)
