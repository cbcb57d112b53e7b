-- The slots from one before each mask to two after it.
mask_windows AS (
    SELECT m.mask_id, m.gap_size, m.slot_offset, m.slot_offset BETWEEN 0 AND m.gap_size - 1 AS hidden, s.*
    FROM (SELECT *, unnest(generate_series(-1, gap_size + 1))::INT AS slot_offset FROM gap_masks) m
    JOIN typical_slots s
        ON s.zone_id = m.zone_id AND s.utc_timestamp = m.start_ts + m.slot_offset * INTERVAL 15 MINUTE
)
