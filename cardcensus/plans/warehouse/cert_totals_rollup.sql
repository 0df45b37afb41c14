SELECT CASE WHEN year IS NULL THEN 'sport' WHEN set_title IS NULL THEN 'year' WHEN card_name IS NULL THEN 'set'
            ELSE 'card' END AS scope,
       sport, year, set_title, card_name, num_sets, num_cards, total_graded
FROM (
    SELECT sport, year, set_title, card_name, count(DISTINCT (year, set_title)) AS num_sets,
           count(DISTINCT (year, set_title, card_name)) AS num_cards, count(*) AS total_graded
    FROM (SELECT DISTINCT sport, year, set_title, card_name, cert_number FROM grade_rows WHERE cert_number <> '')
    GROUP BY sport, ROLLUP (year, set_title, card_name)
)
