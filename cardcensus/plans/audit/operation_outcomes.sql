WITH entries AS (
    SELECT *, min(created_at) FILTER (status = 'STARTED') OVER (PARTITION BY run_id) AS started_at,
           list_contains(json_keys(CASE WHEN json_valid(context) THEN context END), 'checkpoint') AS is_checkpoint
    FROM (SELECT DISTINCT * FROM audit_logs WHERE run_id IS NOT NULL)
), runs AS (
    SELECT run_id, started_at, first(operation ORDER BY created_at, id) AS operation,
           first({'time': created_at, 'status': status} ORDER BY created_at, id) FILTER (
               status IN ('SUCCESS', 'FAILURE', 'PARTIAL') AND (started_at IS NULL OR created_at >= started_at)
           ) AS ending,
           count(*) FILTER (is_checkpoint) AS checkpoints, max(created_at) FILTER (is_checkpoint) AS checkpoint_at
    FROM entries
    GROUP BY run_id, started_at
)
SELECT run_id, operation, started_at, ending.time AS ended_at, coalesce(ending.status, 'OPEN') AS outcome,
       trunc((epoch_us(ending.time) - epoch_us(started_at)) / 1000)::BIGINT AS duration_ms, checkpoints,
       trunc((epoch_us(checkpoint_at) - epoch_us(started_at)) / 1000)::BIGINT AS last_checkpoint_ms
FROM runs
