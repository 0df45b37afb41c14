SELECT *, (epoch_us(stream_time) - epoch_us(created_at)) / 1e6 AS late_by_seconds
FROM (
    SELECT *, max(created_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
    FROM (SELECT DISTINCT id, created_at FROM audit_logs)
)
WHERE late_by_seconds > 600
