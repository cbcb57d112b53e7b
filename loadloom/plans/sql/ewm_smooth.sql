-- Loads more than 200 points before the latest known one weigh less than 1e-24 and are left out.
WITH $readings, $points,
smoothed AS (
    SELECT zone_id, pos,
           sum(earlier * pow(0.75, back)) / sum(pow(0.75, back)) AS smooth_25,
           sum(earlier * pow(0.5, back)) / sum(pow(0.5, back)) AS smooth_50
    FROM (
        SELECT zone_id, pos + back AS pos, back, load_actual AS earlier
        FROM (SELECT *, unnest(range(200)) AS back FROM points WHERE load_actual IS NOT NULL)
    )
    GROUP BY zone_id, pos
    HAVING min(back) = 0
)
SELECT p.zone_id, utc_timestamp, load_actual, smooth_25, smooth_50
FROM points p
ASOF LEFT JOIN smoothed s ON p.zone_id = s.zone_id AND p.pos >= s.pos
