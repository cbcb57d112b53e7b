WITH $readings
SELECT *
FROM readings
QUALIFY 1 = row_number() OVER (
    PARTITION BY zone_id, utc_timestamp ORDER BY received_at DESC, load_actual DESC NULLS LAST
)
