WITH samples AS (SELECT DISTINCT sample_id, kind, unnest(m.labels) FROM metric_samples m)
SELECT *, count(*) AS total
FROM (
    SELECT 'http_requests_total' AS counter, method AS label_1, status_code AS label_2, endpoint AS label_3
    FROM samples WHERE kind = 'http'
    UNION ALL SELECT 'db_operations_total', operation_type, table_name, NULL FROM samples WHERE kind = 'db'
    UNION ALL SELECT 'items_scraped_total', item_type, status, NULL FROM samples WHERE kind = 'item'
    UNION ALL SELECT 'scraping_errors_total', error_type, component, NULL FROM samples WHERE kind = 'error'
)
GROUP BY ALL
