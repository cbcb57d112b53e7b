WITH $readings, $slots, $typical_slots, $mask_windows, $trial_errors
SELECT mask_id, method, zone_id, gap_size, avg(error) AS mae
FROM trial_errors
WHERE method <> 'unseen_profile'
GROUP BY ALL
