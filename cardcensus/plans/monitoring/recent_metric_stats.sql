WITH history AS (
    SELECT name, value, row_number() OVER (PARTITION BY name ORDER BY ts DESC, sample_id DESC) AS back,
           if(ts > (SELECT max(ts) FROM metric_samples) - INTERVAL 300 SECONDS, value, NULL) AS recent
    FROM (SELECT DISTINCT sample_id, ts, name, value FROM metric_samples WHERE kind <> 'profile' AND isfinite(value))
    QUALIFY back <= 1000
)
SELECT name, arg_min(value, back) AS current_value, count(recent) AS recent_count, avg(recent) AS recent_avg,
       min(recent) AS recent_min, max(recent) AS recent_max
FROM history
GROUP BY name
