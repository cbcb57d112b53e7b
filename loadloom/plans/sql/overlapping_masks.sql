SELECT *, coalesce(start_ts <= earlier_end, false) AS collides,
       if(start_ts <= earlier_end, datediff('minute', start_ts, least(end_ts, earlier_end)) // 15, 0) AS shared_slots
FROM (
    SELECT mask_id, zone_id, start_ts, start_ts + gap_size * INTERVAL 15 MINUTE AS end_ts,
           max(end_ts) OVER (
               PARTITION BY zone_id ORDER BY start_ts, mask_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS earlier_end
    FROM gap_masks
)
