WITH queued AS (
    SELECT *, 1000000 * row_number() OVER (PARTITION BY host ORDER BY micros, fetch_id) AS queue_time
    FROM (
        SELECT DISTINCT fetch_id, regexp_extract(url, '://([^/?#]*)', 1) AS host, epoch_us(requested_at) AS micros
        FROM page_fetches
    )
), sent AS (
    SELECT *, queue_time + max(micros - queue_time) OVER (PARTITION BY host ORDER BY queue_time) AS send_micros
    FROM queued
)
SELECT fetch_id, host, make_timestamp(send_micros) AT TIME ZONE 'UTC' AS send_at,
       (send_micros - micros) / 1e6 AS wait_seconds
FROM sent
