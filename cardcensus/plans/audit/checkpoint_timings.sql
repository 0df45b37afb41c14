WITH entries AS (
    SELECT operation, CASE WHEN json_valid(context) THEN context END AS context,
           trunc((epoch_us(created_at)
               - epoch_us(min(created_at) FILTER (status = 'STARTED') OVER (PARTITION BY run_id))) / 1000) AS elapsed
    FROM (SELECT DISTINCT * FROM audit_logs WHERE run_id IS NOT NULL)
)
SELECT operation, json_extract_string(context, '$.checkpoint') AS "checkpoint", count(*) AS times_reached,
       avg(elapsed) AS avg_elapsed_ms, max(elapsed)::BIGINT AS max_elapsed_ms
FROM entries
WHERE list_contains(json_keys(context), 'checkpoint') AND elapsed IS NOT NULL
GROUP BY ALL
