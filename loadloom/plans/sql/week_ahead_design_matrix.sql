WITH $readings, $slots, $filled_slots
SELECT zone_id, utc_timestamp, line AS label, load_actual IS NULL AS label_imputed,
       [
           year(utc_timestamp), weekofyear(utc_timestamp), month(utc_timestamp),
           hour(utc_timestamp) + minute(utc_timestamp) / 60,
           (isodow(utc_timestamp) >= 6)::INT, (hour(utc_timestamp) BETWEEN 7 AND 19)::INT,
           lag(line, 672) OVER s, (lag(line, 673) OVER s + lag(line, 674) OVER s + lag(line, 675) OVER s) / 3
       ] AS features
FROM filled_slots
WINDOW s AS (PARTITION BY zone_id ORDER BY pos)
QUALIFY lag(line, 675) OVER s IS NOT NULL
