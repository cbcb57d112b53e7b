WITH $readings, $slots, $typical_slots, $mask_windows, $trial_errors
SELECT mask_id, replace(method, 'unseen_', '') AS method, count(error) AS scored, avg(error) AS mae
FROM trial_errors e
WHERE hidden AND e.method <> 'profile'
GROUP BY ALL
