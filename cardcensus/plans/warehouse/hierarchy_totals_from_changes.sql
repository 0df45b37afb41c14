WITH scraped AS (
    SELECT card_uid, set_id FROM upsert_feed
    WHERE entity = 'cards' AND card_uid IS NOT NULL AND category_id IS NOT NULL AND year_id IS NOT NULL
        AND set_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY card_uid ORDER BY scraped_at DESC, record_id DESC) = 1
), kept AS (
    SELECT card_uid, coalesce(s.set_id, c.set_id) AS set_id
    FROM cards c FULL JOIN scraped s USING (card_uid) WHERE coalesce(c.is_active, true)
), graded AS (
    SELECT card_uid, sum(count) AS copies FROM populations
    WHERE snapshot_id = (SELECT arg_max(id, captured_at) FROM snapshots) GROUP BY card_uid
), per_set AS (
    SELECT s.id, s.year_id, y.category_id, count(k.card_uid) AS items, coalesce(sum(g.copies), 0) AS copies
    FROM card_sets s LEFT JOIN category_years y ON y.id = s.year_id
    LEFT JOIN kept k ON k.set_id = s.id LEFT JOIN graded g ON g.card_uid = k.card_uid
    GROUP BY ALL
), below AS (
    SELECT 'set' AS scope, id, id AS set_id, items, copies FROM per_set
    UNION ALL SELECT 'year', y.id, s.id, items, copies FROM category_years y LEFT JOIN per_set s ON s.year_id = y.id
    UNION ALL SELECT 'category', c.id, s.id, items, copies FROM categories c LEFT JOIN per_set s ON s.category_id = c.id
)
SELECT scope, id, count(set_id) AS num_sets, coalesce(sum(items), 0)::BIGINT AS total_items,
    coalesce(sum(copies), 0)::BIGINT AS total_graded
FROM below GROUP BY scope, id
