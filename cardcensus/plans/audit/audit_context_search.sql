WITH entries AS (
    SELECT DISTINCT id, created_at, operation, CASE WHEN json_valid(context) THEN context END AS context
    FROM audit_logs
)
SELECT 'db_error' AS search, id, created_at, operation
FROM entries WHERE json_extract_string(context, '$.error_code') = 'DB_ERROR'
UNION ALL
SELECT 'card_request', id, created_at, operation
FROM entries WHERE json_extract_string(context, '$.request.page_kind') = 'card_details'
