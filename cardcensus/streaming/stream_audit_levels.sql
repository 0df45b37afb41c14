SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start, level,
       count(*) AS entries, avg(execution_time_ms) AS avg_execution_time_ms
FROM (SELECT DISTINCT * FROM audit_logs)
GROUP BY ALL
