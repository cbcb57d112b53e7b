WITH $readings, $slots, $gaps
SELECT length, count(*) AS gaps, count(DISTINCT zone_id) AS zones, length * count(*) AS missing_slots
FROM gaps
GROUP BY length
