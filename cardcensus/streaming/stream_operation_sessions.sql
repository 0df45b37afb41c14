WITH runs AS (
    SELECT run_id, min(created_at) AS started_at, min(created_at) + INTERVAL 3600 SECONDS AS deadline
    FROM audit_logs
    WHERE status = 'STARTED' AND run_id IS NOT NULL
    GROUP BY run_id
)
SELECT r.run_id, started_at,
       coalesce(e.status, if((SELECT max(created_at) FROM audit_logs) > deadline, 'TIMEOUT', 'OPEN')) AS outcome,
       (epoch_us(e.created_at) - epoch_us(started_at)) // 1000 AS duration_ms
FROM runs r
LEFT JOIN audit_logs e ON e.run_id = r.run_id AND e.status IN ('SUCCESS', 'FAILURE', 'PARTIAL')
    AND e.created_at BETWEEN started_at AND deadline
QUALIFY row_number() OVER (PARTITION BY r.run_id ORDER BY e.created_at, e.id) = 1
