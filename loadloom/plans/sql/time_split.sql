WITH $readings
SELECT zone_id, utc_timestamp, load_actual, utc_timestamp::DATE AS day,
       if(day < max(day) OVER () - 7, 'train', 'test') AS split
FROM readings
