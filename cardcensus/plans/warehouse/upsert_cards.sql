WITH given AS (
    SELECT DISTINCT ON (card_uid) * FROM upsert_feed
    WHERE entity = 'cards' AND card_uid IS NOT NULL AND category_id IS NOT NULL AND year_id IS NOT NULL
      AND set_id IS NOT NULL
    ORDER BY scraped_at DESC, record_id DESC
)
SELECT g.card_uid,
       coalesce(c.id, (SELECT coalesce(max(id), 0) FROM cards)
           + row_number() OVER (PARTITION BY c.id IS NULL ORDER BY g.card_uid)) AS id,
       g.category_id, g.year_id, g.set_id, g.card_number, g.player, g.detail_url, g.image_url, g.subset_name,
       g.variation, g.cert_number, coalesce(c.is_active, true) AS is_active, g.scraped_at AS updated_at,
       if(c.id IS NULL, 'inserted', 'updated') AS action
FROM given g LEFT JOIN cards c USING (card_uid)
UNION ALL BY NAME
SELECT *, 'untouched' AS action FROM cards ANTI JOIN given USING (card_uid)
