-- Slots with the count, sum and rounded mean of their zone's known loads at the same time of the week.
typical_slots AS (
    SELECT *, count(load_actual) OVER weekly AS week_count, sum(load_actual) OVER weekly AS week_sum,
           round_even(round(avg(load_actual) OVER weekly * 100, 6), 0) / 100 AS profile
    FROM slots
    WINDOW weekly AS (PARTITION BY zone_id, pos % 672)
)
