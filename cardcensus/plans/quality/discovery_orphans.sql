WITH found_years AS (SELECT DISTINCT sport, year FROM upsert_feed WHERE entity = 'years_index'),
found_sets AS (SELECT DISTINCT sport, year, set_title FROM upsert_feed WHERE entity = 'sets_per_year'),
found_cards AS (SELECT DISTINCT sport, year, set_title, card_name FROM upsert_feed WHERE entity = 'cards_per_set'),
found_copies AS (SELECT DISTINCT sport, year, set_title, card_name, cert_number FROM grade_rows)
SELECT *, count(*) AS n_children
FROM (
    SELECT 'grade_rows' AS entity, sport, year, set_title, card_name
    FROM found_copies ANTI JOIN found_cards USING (sport, year, set_title, card_name)
    UNION ALL SELECT 'cards_per_set', sport, year, set_title, NULL
    FROM found_cards ANTI JOIN found_sets USING (sport, year, set_title)
    UNION ALL SELECT 'sets_per_year', sport, year, NULL, NULL FROM found_sets ANTI JOIN found_years USING (sport, year)
    UNION ALL SELECT 'years_index', sport, NULL, NULL, NULL FROM found_years ANTI JOIN categories ON name = sport
)
GROUP BY ALL
