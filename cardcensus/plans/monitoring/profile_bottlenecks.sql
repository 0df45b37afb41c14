WITH sections AS (
    SELECT name, count(*) AS total_calls, sum(value) AS total_time, avg(value) AS average_time,
           min(value) AS min_time, max(value) AS max_time
    FROM (SELECT DISTINCT sample_id, name, value FROM metric_samples WHERE kind = 'profile' AND isfinite(value))
    GROUP BY name
)
SELECT *, if(sum(total_time) OVER () > 0, 100 * total_time / sum(total_time) OVER (), 0) AS total_percentage,
       total_percentage >= 10 AS is_bottleneck
FROM sections
ORDER BY total_percentage DESC, name
