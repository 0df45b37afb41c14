SELECT operation, avg(execution_time_ms) AS avg_time_ms, count(*) AS entries
FROM (SELECT DISTINCT * FROM audit_logs WHERE execution_time_ms IS NOT NULL)
GROUP BY operation
ORDER BY avg_time_ms DESC, operation NULLS FIRST
