WITH $readings, $points
SELECT zone_id, edge, edge_rank::INT AS edge_rank, utc_timestamp, load_actual
FROM (
    SELECT *, 'first' AS edge, pos + 1 AS edge_rank FROM points
    UNION ALL
    SELECT *, 'last', count(*) OVER (PARTITION BY zone_id) - pos FROM points
)
WHERE edge_rank <= 2
