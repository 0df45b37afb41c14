SELECT (row_number() OVER (ORDER BY created_at DESC, id DESC))::INT AS pos, id, created_at, message AS statement,
       count(*) OVER () AS total_queries, avg(if(status = 'SUCCESS', 1, 0)) OVER () AS success_rate,
       avg(execution_time_ms) OVER () / 1000 AS avg_processing_time
FROM (SELECT DISTINCT * FROM audit_logs WHERE operation = 'API_QUERY')
QUALIFY pos <= 10
