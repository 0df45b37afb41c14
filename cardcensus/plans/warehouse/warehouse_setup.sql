WITH sports AS (
    SELECT unnest(['baseball', 'football', 'basketball', 'hockey', 'soccer']) AS name
    EXCEPT SELECT name FROM categories
), scale AS (
    SELECT unnest(['10.0', '9.5', '9.0', '8.5', '8.0', '7.5', '7.0']) AS name
    EXCEPT SELECT grade_label FROM grades
)
SELECT 'categories' AS table_name, name, id, NULL::DECIMAL(3, 1) AS grade_value, is_active, false AS inserted
FROM categories
UNION ALL
SELECT 'grades', grade_label, id, grade_value, is_active, false FROM grades
UNION ALL
SELECT 'categories', name, (SELECT coalesce(max(id), 0) FROM categories) + row_number() OVER (ORDER BY name),
       NULL, true, true
FROM sports
UNION ALL
SELECT 'grades', name, (SELECT coalesce(max(id), 0) FROM grades) + row_number() OVER (ORDER BY name),
       name::DECIMAL(3, 1), true, true
FROM scale
