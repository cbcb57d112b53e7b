-- The error of each closed-form fill at every slot of the wholly known mask windows.
trial_errors AS (
    SELECT mask_id, zone_id, gap_size, hidden, method, abs(fill - load_actual) AS error
    FROM (
        SELECT *, unnest(['nearest', 'linear', 'quadratic', 'profile', 'unseen_profile']) AS method,
               unnest([
                   if(hidden, if(x <= n - x, v0, v1), load_actual),
                   if(hidden, v0 + (v1 - v0) * x / n, load_actual),
                   v0 * (x - n) * (x - n - 1) / (n * (n + 1)) - v1 * x * (x - n - 1) / n + v2 * x * (x - n) / (n + 1),
                   profile,
                   (week_sum - hidden_sum) / nullif(week_count - hidden_count, 0)
               ]) AS fill
        FROM (
            SELECT *, (slot_offset + 1)::DOUBLE AS x, (gap_size + 1)::DOUBLE AS n,
                   max(load_actual) FILTER (slot_offset = -1) OVER trial AS v0,
                   max(load_actual) FILTER (slot_offset = gap_size) OVER trial AS v1,
                   max(load_actual) FILTER (slot_offset = gap_size + 1) OVER trial AS v2,
                   sum(load_actual) FILTER (hidden) OVER weekly AS hidden_sum,
                   count(*) FILTER (hidden) OVER weekly AS hidden_count
            FROM mask_windows
            WINDOW trial AS (PARTITION BY mask_id), weekly AS (PARTITION BY mask_id, pos % 672)
            QUALIFY count(load_actual) OVER trial = gap_size + 3
        )
    )
)
