utc_timestamp::DATE AS day,
(utc_timestamp::DATE - DATE '0001-01-01' + 1)::INT AS day_ordinal,
hour(utc_timestamp)::INT AS hour,
hour(utc_timestamp) + if(minute(utc_timestamp) IN (15, 30, 45), minute(utc_timestamp) / 60, 0) AS hour_minute,
weekofyear(utc_timestamp)::INT AS week_of_year,
month(utc_timestamp)::INT AS month,
year(utc_timestamp)::INT AS year,
(isodow(utc_timestamp) >= 6)::INT AS is_weekend,
EXISTS (
    SELECT 1 FROM holiday_calendar h WHERE h.country = t.country AND h.holiday_date = t.utc_timestamp::DATE
)::INT AS is_holiday
