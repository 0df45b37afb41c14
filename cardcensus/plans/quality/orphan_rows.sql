WITH pointers AS (
    SELECT 'category_years' AS child_table, 'category_id' AS child_column, category_id::VARCHAR AS missing_value
    FROM category_years
    UNION ALL SELECT 'card_sets', unnest(['category_id', 'year_id']), unnest([category_id, year_id])::VARCHAR
    FROM card_sets
    UNION ALL SELECT 'cards', unnest(['category_id', 'year_id', 'set_id']),
                     unnest([category_id, year_id, set_id])::VARCHAR
    FROM cards
    UNION ALL SELECT 'populations', unnest(['card_uid', 'grade_id', 'snapshot_id']),
                     unnest([card_uid, grade_id::VARCHAR, snapshot_id::VARCHAR])
    FROM populations
    UNION ALL SELECT entity, replace(entity, '_totals', '_id'),
                     (CASE entity WHEN 'category_totals' THEN category_id WHEN 'year_totals' THEN year_id
                                  ELSE set_id END)::VARCHAR
    FROM (SELECT DISTINCT * FROM upsert_feed WHERE entity IN ('category_totals', 'year_totals', 'set_totals'))
), parents AS (
    SELECT 'category_id' AS child_column, id::VARCHAR AS missing_value FROM categories
    UNION ALL SELECT 'year_id', id::VARCHAR FROM category_years
    UNION ALL SELECT 'set_id', id::VARCHAR FROM card_sets
    UNION ALL SELECT 'card_uid', card_uid FROM cards
    UNION ALL SELECT 'grade_id', id::VARCHAR FROM grades
    UNION ALL SELECT 'snapshot_id', id::VARCHAR FROM snapshots
)
SELECT child_table, child_column, missing_value, count(*) AS n_rows
FROM pointers ANTI JOIN parents USING (child_column, missing_value)
GROUP BY ALL
