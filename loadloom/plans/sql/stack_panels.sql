SELECT source, zone_id, utc_timestamp,
       if(isnan(load_actual), NULL, load_actual) AS load_actual,
       if(isnan(load_forecast), NULL, load_forecast) AS load_forecast,
       received_at, issued_at, correction_id, reason
FROM (
    SELECT 'load_readings' AS source, * FROM load_readings
    UNION ALL BY NAME
    SELECT 'load_corrections' AS source, * FROM load_corrections
    UNION ALL BY NAME
    SELECT 'load_forecasts' AS source, * FROM load_forecasts
)
