WITH $readings
SELECT *, if(dense_rank() OVER (ORDER BY day DESC) <= 7, 'holdout', 'train') AS split
FROM (
    SELECT zone_id, utc_timestamp::DATE AS day
    FROM readings
    WHERE load_actual IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT hour(utc_timestamp)) = 24
)
