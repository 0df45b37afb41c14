SELECT search, id, row_number() OVER (PARTITION BY search ORDER BY created_at DESC, id DESC) AS pos,
       created_at, operation, error_message
FROM (
    SELECT 'constraint' AS search, * FROM audit_logs WHERE level = 'ERROR' AND contains(error_message, 'constraint')
    UNION SELECT 'failure', * FROM audit_logs WHERE level = 'ERROR' AND status = 'FAILURE'
    UNION SELECT 'last_day', * FROM audit_logs
    WHERE created_at >= (SELECT max(created_at) FROM audit_logs) - INTERVAL 24 HOURS
)
