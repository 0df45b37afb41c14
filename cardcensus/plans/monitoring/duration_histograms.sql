WITH samples AS (
    SELECT DISTINCT sample_id, kind, value, if(kind = 'http', m.labels.method, m.labels.operation_type) AS label_1,
           if(kind = 'http', m.labels.endpoint, m.labels.table_name) AS label_2
    FROM metric_samples m
    WHERE kind IN ('http', 'db') AND isfinite(value)
)
SELECT kind, label_1, label_2, le, count(*) FILTER (le = '+Inf' OR value <= try_cast(le AS DOUBLE)) AS bucket_count,
       count(*) AS sample_count, sum(value) AS sum_seconds
FROM (
    SELECT *, unnest(['0.005', '0.01', '0.025', '0.05', '0.075', '0.1', '0.25', '0.5', '0.75', '1.0', '2.5', '5.0',
                      '7.5', '10.0', '+Inf']) AS le
    FROM samples
)
GROUP BY kind, label_1, label_2, le
