WITH $readings, $slots, $gaps
SELECT zone_id, start_ts AS gap_start, end_ts AS gap_end, length, if(length <= 150, 'middle', 'long') AS band
FROM gaps g
WHERE length >= 30 AND first_pos > 0 AND last_pos < (SELECT max(pos) FROM slots s WHERE s.zone_id = g.zone_id)
