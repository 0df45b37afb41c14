WITH timings AS (
    SELECT DISTINCT sample_id, ts, name, coalesce(m.labels.component, 'unknown') AS component,
           m.labels.error_type AS error_type, round(value * 1e6)::BIGINT AS micros
    FROM metric_samples m
    WHERE kind = 'profile' AND value BETWEEN 0 AND 1000000
)
SELECT sample_id, 'STARTED' AS status, 'INFO' AS level, component, name AS operation, 'Operation: ' || name AS message,
       NULL::BIGINT AS execution_time_ms, NULL::VARCHAR AS error_type, ts AS created_at
FROM timings
UNION ALL
SELECT sample_id, 'SUCCESS', 'INFO', component, name, printf('Performance: %s completed in %dms', name, micros // 1000),
       micros // 1000, NULL, ts + to_microseconds(micros)
FROM timings WHERE error_type IS NULL
UNION ALL
SELECT sample_id, 'FAILURE', 'ERROR', component, name, 'Operation ' || name || ' failed', NULL, error_type,
       ts + to_microseconds(micros)
FROM timings WHERE error_type IS NOT NULL
