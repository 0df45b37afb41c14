WITH records AS (
    SELECT record_id, row_number() OVER (ORDER BY scraped_at, record_id) AS pos, card_uid
    FROM (SELECT DISTINCT * FROM upsert_feed)
    WHERE entity = 'cards' AND card_uid IS NOT NULL AND category_id IS NOT NULL AND year_id IS NOT NULL
      AND set_id IS NOT NULL
), new_cards AS (
    SELECT card_uid, min(pos) AS first_pos,
           (SELECT coalesce(max(id), 0) FROM cards) + row_number() OVER (ORDER BY min(pos)) AS id
    FROM records ANTI JOIN cards USING (card_uid)
    GROUP BY card_uid
)
SELECT r.*, coalesce(c.id, n.id) AS card_id, r.pos IS NOT DISTINCT FROM n.first_pos AS created
FROM records r LEFT JOIN cards c USING (card_uid) LEFT JOIN new_cards n USING (card_uid)
