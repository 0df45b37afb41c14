SELECT name, to_timestamp(10 * (pane - back)) AS window_start, count(*) AS samples, avg(value) AS avg_value,
       min(value) AS min_value, max(value) AS max_value
FROM (
    SELECT name, value, epoch_us(ts) // 10000000 AS pane, unnest(range(30)) AS back
    FROM (SELECT DISTINCT sample_id, ts, name, value FROM metric_samples WHERE kind <> 'profile' AND isfinite(value))
)
GROUP BY ALL
