WITH trail AS (
    SELECT DISTINCT id, created_at,
           if(upper(level) IN ('DEBUG', 'INFO', 'WARNING', 'ERROR', 'CRITICAL'), upper(level), 'INFO') AS level,
           operation, status, run_id, CASE WHEN json_valid(context) THEN context END AS context
    FROM audit_logs
    WHERE (status NOT IN ('STARTED', 'SUCCESS', 'FAILURE', 'PARTIAL') OR execution_time_ms < 0) IS NOT TRUE
), recent AS (
    SELECT * FROM trail WHERE created_at >= (SELECT max(created_at) FROM trail) - INTERVAL 24 HOURS
)
SELECT * EXCLUDE (context) FROM (
    SELECT 'recent' AS search, * FROM recent
    UNION ALL SELECT 'failure', * FROM trail WHERE level = 'ERROR' AND status = 'FAILURE'
    UNION ALL SELECT 'error_code', * FROM trail WHERE json_extract_string(context, '$.error_code') = 'DB_ERROR'
    UNION ALL SELECT 'failed_run', * FROM trail WHERE run_id IN (SELECT run_id FROM recent WHERE status = 'FAILURE')
)
