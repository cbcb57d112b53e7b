WITH times AS (SELECT DISTINCT zone_id, utc_timestamp, country FROM load_readings LEFT JOIN grid_zones USING (zone_id))
SELECT zone_id, utc_timestamp, day, day_ordinal, year, month, day(day)::INT AS day_of_month, hour, week_of_year,
       hour_minute, strftime(day, '%a') AS weekday_name, is_weekend, (hour BETWEEN 7 AND 19)::INT AS day_or_night,
       is_holiday
FROM (SELECT *, $calendar_columns FROM times t)
