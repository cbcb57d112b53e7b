WITH $readings, $slots,
centred AS (SELECT *, load_actual - avg(load_actual) OVER (PARTITION BY zone_id) AS deviation FROM slots),
wanted AS (
    SELECT *, unnest(range(672, 677) || range(768, 773) || range(1344, 1349) || range(35712, 35717))::INT AS lag_slots
    FROM centred
)
SELECT a.zone_id, lag_slots, count(a.deviation * b.deviation) AS pairs,
       if(max(a.load_actual) - min(a.load_actual) > 1e-12 * abs(max(a.load_actual)),
          sum(a.deviation * b.deviation) / sum(a.deviation ** 2), NULL) AS acf
FROM wanted a
LEFT JOIN centred b ON b.zone_id = a.zone_id AND b.pos = a.pos - lag_slots
GROUP BY a.zone_id, lag_slots
