WITH events AS (
    SELECT DISTINCT sample_id, ts, kind, labels.table_name, labels.error_type,
        coalesce(labels.operation_type, 'unknown') AS operation,
        coalesce(nullif(labels.component, ''), 'unknown') AS component
    FROM metric_samples
)
SELECT sample_id, 'INFO' AS level, 'SUCCESS' AS status, 'database' AS component, operation,
    'Operation: ' || operation AS message, 'error_type,record_count,source,table' AS context_keys,
    table_name AS context_table, 'none' AS context_error_type, ts AS created_at
FROM events WHERE kind = 'db'
UNION ALL
SELECT sample_id, 'ERROR', 'FAILURE', component, NULL, 'Error in ' || component || ' component',
    'error_type,source,table', 'none', error_type, ts
FROM events WHERE kind = 'error'
