SELECT DISTINCT id,
       if(upper(level) IN ('DEBUG', 'INFO', 'WARNING', 'ERROR', 'CRITICAL'), upper(level), 'INFO') AS level,
       coalesce(nullif(split_part(component, '.', -1), ''), 'unknown') AS component, status, created_at,
       (status NOT IN ('STARTED', 'SUCCESS', 'FAILURE', 'PARTIAL') OR execution_time_ms < 0) IS NOT TRUE AS stored,
       -- id, level, component, message and created_at are always there.
       5 + list_count([operation, status, error_code, error_message, context, stack_trace, user_agent, ip_address,
                       execution_time_ms::VARCHAR, run_id])::INT AS logged_fields
FROM audit_logs
