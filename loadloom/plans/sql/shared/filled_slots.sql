-- Slots with their known neighbours, the line between those, and the length of their run of nulls.
filled_slots AS (
    SELECT *,
           coalesce(load_actual, v0 + coalesce((v1 - v0) * (pos - p0) / nullif(p1 - p0, 0), 0)) AS line,
           CASE WHEN load_actual IS NULL THEN coalesce(p1, slot_count) - coalesce(p0, -1) - 1 ELSE 0 END AS gap_length
    FROM (
        SELECT *, count(*) OVER (PARTITION BY zone_id) AS slot_count,
               max(pos) FILTER (load_actual IS NOT NULL) OVER up_to AS p0,
               arg_max(load_actual, pos) OVER up_to AS v0,
               min(pos) FILTER (load_actual IS NOT NULL) OVER down_to AS p1,
               arg_min(load_actual, pos) OVER down_to AS v1
        FROM slots
        WINDOW up_to AS (PARTITION BY zone_id ORDER BY pos), down_to AS (PARTITION BY zone_id ORDER BY pos DESC)
    )
)
