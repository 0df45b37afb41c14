WITH given AS (
    SELECT DISTINCT ON (card_uid) * FROM upsert_feed
    WHERE entity = 'cards' AND card_uid IS NOT NULL AND category_id IS NOT NULL AND year_id IS NOT NULL
      AND set_id IS NOT NULL
    ORDER BY scraped_at DESC, record_id DESC
)
SELECT card_uid, * EXCLUDE (card_uid), 'untouched' AS action FROM cards ANTI JOIN given USING (card_uid)
UNION ALL BY NAME
SELECT card_uid, (SELECT coalesce(max(id), 0) FROM cards) + row_number() OVER (ORDER BY card_uid) AS id,
       category_id, year_id, set_id, card_number, player, true AS is_active, scraped_at AS updated_at,
       if(card_uid IN (SELECT card_uid FROM cards), 'replaced', 'inserted') AS action
FROM given
