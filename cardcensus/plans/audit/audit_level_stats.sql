SELECT level, count(*) AS entries, avg(execution_time_ms) AS avg_execution_time_ms
FROM (SELECT DISTINCT * FROM audit_logs)
WHERE created_at > (SELECT max(created_at) FROM audit_logs) - INTERVAL 24 HOURS
GROUP BY level
