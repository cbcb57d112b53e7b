WITH $readings, $slots, $filled_slots,
trends AS (
    SELECT zone_id, utc_timestamp, pos % 672 AS phase, line,
           (sum(line) OVER (s ROWS BETWEEN 335 PRECEDING AND 335 FOLLOWING)
            + (lag(line, 336) OVER s + lead(line, 336) OVER s) / 2) / 672 AS trend
    FROM filled_slots
    WHERE v0 IS NOT NULL AND v1 IS NOT NULL
    WINDOW s AS (PARTITION BY zone_id ORDER BY pos)
    QUALIFY count(*) OVER (PARTITION BY zone_id) >= 1344
),
seasons AS (
    SELECT zone_id, phase, avg(line - trend) - avg(avg(line - trend)) OVER (PARTITION BY zone_id) AS seasonal
    FROM trends
    GROUP BY zone_id, phase
)
SELECT zone_id, utc_timestamp, line AS load_actual, trend, seasonal, line - trend - seasonal AS resid
FROM trends
JOIN seasons USING (zone_id, phase)
