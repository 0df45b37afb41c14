WITH copies AS (
    SELECT batch, sport, year, set_title, card_name, cert_number,
           last(grade ORDER BY scraped_at, record_id) FILTER (list_contains(omitted, 'grade') IS NOT TRUE) AS grade
    FROM grade_rows
    JOIN (VALUES (1), (2), (3)) AS batches(batch) ON batch > 1 OR scraped_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'
    WHERE cert_number <> '' AND regexp_full_match(year, '[0-9]{4}')
      AND (grade IS NULL OR regexp_full_match(grade, '[0-9]+(\.[0-9])?'))
    GROUP BY batch, sport, year, set_title, card_name, cert_number
    HAVING batch < 3 OR max(scraped_at) >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
)
SELECT batch, CASE WHEN year IS NULL THEN 'sport' WHEN set_title IS NULL THEN 'year' WHEN card_name IS NULL THEN 'set'
                   ELSE 'card' END AS scope,
       sport, year, set_title, card_name, num_sets, num_cards, total_graded, num_grades
FROM (
    SELECT batch, sport, year, set_title, card_name, count(DISTINCT (year, set_title)) AS num_sets,
           count(DISTINCT (year, set_title, card_name)) AS num_cards, count(*) AS total_graded,
           count(DISTINCT grade) AS num_grades
    FROM copies
    GROUP BY batch, sport, ROLLUP (year, set_title, card_name)
)
