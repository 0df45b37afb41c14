WITH per_set AS (
    SELECT s.id, s.year_id, count(DISTINCT c.id) AS items, sum(p.count) AS graded
    FROM card_sets s
    LEFT JOIN cards c ON c.set_id = s.id
    LEFT JOIN (SELECT * FROM populations WHERE snapshot_id = (SELECT arg_max(id, captured_at) FROM snapshots)) p
        ON p.card_uid = c.card_uid
    GROUP BY ALL
), members AS (
    SELECT 'set' AS scope, id, id AS set_id, items, graded FROM per_set
    UNION ALL
    SELECT 'year', y.id, s.id, items, graded FROM category_years y LEFT JOIN per_set s ON s.year_id = y.id
    UNION ALL
    SELECT 'category', k.id, s.id, items, graded
    FROM categories k LEFT JOIN category_years y ON y.category_id = k.id LEFT JOIN per_set s ON s.year_id = y.id
)
SELECT scope, id, count(set_id) AS num_sets, coalesce(sum(items), 0)::BIGINT AS total_items,
       coalesce(sum(graded), 0)::BIGINT AS total_graded
FROM members
GROUP BY ALL
