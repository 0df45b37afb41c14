WITH accepted AS (
    SELECT * FROM upsert_feed
    WHERE sport IS NOT NULL AND set_title IS NOT NULL AND page_url IS NOT NULL AND urls IS NOT NULL
      AND regexp_full_match(year, '[0-9]{4}')
), listed_sets AS (
    SELECT DISTINCT ON (sport, year, set_title) * FROM accepted
    WHERE entity = 'sets_per_year' ORDER BY scraped_at DESC, record_id DESC
), listed_cards AS (
    SELECT DISTINCT ON (sport, year, set_title, card_name) * FROM accepted
    WHERE entity = 'cards_per_set' AND card_name IS NOT NULL ORDER BY scraped_at DESC, record_id DESC
)
SELECT 'metric_key' AS search, sport, year, set_title, NULL::VARCHAR AS card_name
FROM listed_sets WHERE list_contains(json_keys(CASE WHEN json_valid(metrics) THEN metrics END), 'total_cards')
UNION ALL
SELECT 'card_url', sport, year, set_title, card_name
FROM listed_cards WHERE list_contains(urls, 'https://slabs.example/pop-report/card/c0000000123')
