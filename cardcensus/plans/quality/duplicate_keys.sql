WITH groups AS (
    SELECT 'categories' AS table_name, count(*) AS n FROM categories GROUP BY name
    UNION ALL SELECT 'category_years', count(*) FROM category_years WHERE category_id IS NOT NULL
    GROUP BY category_id, year
    UNION ALL SELECT 'card_sets', count(*) FROM card_sets WHERE year_id IS NOT NULL GROUP BY year_id, set_name
    UNION ALL SELECT 'cards', count(*) FROM cards GROUP BY card_uid
    UNION ALL SELECT 'grades', count(*) FROM grades GROUP BY grade_label
    UNION ALL SELECT 'snapshots', count(*) FROM snapshots GROUP BY captured_at
    UNION ALL SELECT 'populations', count(*) FROM populations GROUP BY snapshot_id, card_uid, grade_id
    UNION ALL SELECT 'audit_logs', count(*) FROM audit_logs GROUP BY id
    UNION ALL SELECT 'grade_rows', count(*) FROM grade_rows WHERE cert_number IS NOT NULL
    GROUP BY sport, year, set_title, card_name, cert_number
    UNION ALL SELECT 'totals_rollups', count(*) FROM upsert_feed WHERE entity = 'totals_rollups'
    GROUP BY scope, sport, year, set_title, card_name
)
SELECT table_name, count(n) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys,
       coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows, coalesce(max(n), 0) AS largest_group
FROM unnest(['categories', 'category_years', 'card_sets', 'cards', 'grades', 'snapshots', 'populations',
             'audit_logs', 'grade_rows', 'totals_rollups']) t(table_name)
LEFT JOIN groups USING (table_name)
GROUP BY table_name
