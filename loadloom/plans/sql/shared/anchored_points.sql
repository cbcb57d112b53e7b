-- Points with the known point at or before them (0), at or after them (1) and the one after that (2).
known_points AS (
    SELECT *, lead(pos) OVER series AS next_pos, lead(load_actual) OVER series AS next_load
    FROM points
    WHERE load_actual IS NOT NULL
    WINDOW series AS (PARTITION BY zone_id ORDER BY pos)
),
anchored_points AS (
    SELECT p.*, a.utc_timestamp AS t0, a.pos AS p0, a.load_actual AS v0,
           b.pos AS p1, b.load_actual AS v1, b.next_pos AS p2, b.next_load AS v2
    FROM points p
    ASOF LEFT JOIN known_points a ON p.zone_id = a.zone_id AND p.pos >= a.pos
    ASOF LEFT JOIN known_points b ON p.zone_id = b.zone_id AND p.pos <= b.pos
)
