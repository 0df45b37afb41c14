WITH sports AS (SELECT id, name = 'Hockey' AS gone FROM categories),
scale AS (SELECT id, grade_label = 'AUTH' AS gone FROM grades),
captures AS (SELECT id, captured_at < TIMESTAMPTZ '2024-01-01 00:00:00+00' AS gone FROM snapshots),
issue_years AS (SELECT id, category_id IN (SELECT id FROM sports WHERE gone) AS gone FROM category_years),
issues AS (
    SELECT id, category_id IN (SELECT id FROM sports WHERE gone)
        OR year_id IN (SELECT id FROM issue_years WHERE gone) AS gone
    FROM card_sets
), items AS (
    SELECT card_uid, category_id IN (SELECT id FROM sports WHERE gone)
        OR year_id IN (SELECT id FROM issue_years WHERE gone) OR set_id IN (SELECT id FROM issues WHERE gone) AS gone
    FROM cards
), all_rows AS (
    SELECT 'populations' AS table_name, card_uid IN (SELECT card_uid FROM items WHERE gone)
        OR grade_id IN (SELECT id FROM scale WHERE gone) OR snapshot_id IN (SELECT id FROM captures WHERE gone) AS gone
    FROM populations
    UNION ALL SELECT 'categories', gone FROM sports
    UNION ALL SELECT 'category_years', gone FROM issue_years
    UNION ALL SELECT 'card_sets', gone FROM issues
    UNION ALL SELECT 'cards', gone FROM items
    UNION ALL SELECT 'grades', gone FROM scale
    UNION ALL SELECT 'snapshots', gone FROM captures
)
SELECT t.table_name, count(r.table_name) AS rows_before, count(*) FILTER (gone) AS rows_deleted,
       count(r.table_name) FILTER (gone IS NOT TRUE) AS rows_after
FROM unnest(['categories', 'category_years', 'card_sets', 'cards', 'grades', 'snapshots', 'populations']) t(table_name)
LEFT JOIN all_rows r ON r.table_name = t.table_name
GROUP BY t.table_name
