WITH listed AS (
    SELECT * FROM upsert_feed WHERE sport IS NOT NULL AND page_url IS NOT NULL AND regexp_full_match(year, '[0-9]{4}')
), years AS (
    SELECT DISTINCT sport, year, CASE WHEN [sport, year] = ['Hockey', '2003'] THEN 'requested' END AS cause
    FROM listed
    WHERE entity = 'years_index'
), sets AS (
    SELECT DISTINCT sport, year, set_title,
           CASE WHEN [sport, year] = ['Baseball', '1987'] AND set_title IN ('Kestrova', 'Brelmoor') THEN 'requested'
                WHEN years.cause IS NOT NULL THEN 'cascade' END AS cause
    FROM listed LEFT JOIN years USING (sport, year)
    WHERE entity = 'sets_per_year' AND set_title IS NOT NULL AND urls IS NOT NULL
), named_cards AS (
    SELECT DISTINCT sport, year, set_title, card_name,
           CASE WHEN [sport, year, set_title, card_name] = ['Baseball', '1989', 'Zorvane', 'Orvel Tazkin #1']
                THEN 'requested' WHEN sets.cause IS NOT NULL THEN 'cascade' END AS cause
    FROM listed LEFT JOIN sets USING (sport, year, set_title)
    WHERE entity = 'cards_per_set' AND set_title IS NOT NULL AND card_name IS NOT NULL AND urls IS NOT NULL
), copies AS (
    SELECT DISTINCT sport, year, set_title, card_name, cert_number,
           CASE WHEN cert_number = 'K100000123' THEN 'requested'
                WHEN named_cards.cause IS NOT NULL THEN 'cascade' END AS cause
    FROM grade_rows LEFT JOIN named_cards USING (sport, year, set_title, card_name)
    WHERE cert_number <> '' AND regexp_full_match(year, '[0-9]{4}')
      AND (grade IS NULL OR regexp_full_match(grade, '[0-9]+(\.[0-9])?'))
)
SELECT table_name, sport, year, set_title, card_name, cert_number, cause,
       count(*) FILTER (cause IS NULL) OVER (PARTITION BY table_name) AS rows_after
FROM (
    SELECT 'years_index' AS table_name, * FROM years
    UNION ALL BY NAME SELECT 'sets_per_year' AS table_name, * FROM sets
    UNION ALL BY NAME SELECT 'cards_per_set' AS table_name, * FROM named_cards
    UNION ALL BY NAME SELECT 'card_grade_rows' AS table_name, * FROM copies
)
QUALIFY cause IS NOT NULL
