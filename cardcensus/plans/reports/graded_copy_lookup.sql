WITH copies AS (
    SELECT sport, year, set_title, card_name, cert_number, last(card_url ORDER BY scraped_at, record_id) AS card_url,
           last(grade ORDER BY scraped_at, record_id) FILTER (list_contains(omitted, 'grade') IS NOT TRUE) AS grade,
           min(scraped_at) AS discovered_at
    FROM grade_rows
    WHERE cert_number <> '' AND regexp_full_match(year, '[0-9]{4}')
      AND (grade IS NULL OR regexp_full_match(grade, '[0-9]+(\.[0-9])?'))
    GROUP BY sport, year, set_title, card_name, cert_number
)
SELECT 'certificate' AS search, * FROM copies
WHERE regexp_replace(cert_number, '[^0-9]', '', 'g') IN ('100000123', '100000456', '100000789')
UNION ALL
SELECT 'player', * FROM copies
WHERE split_part(card_url, '?', 1) IN (
    SELECT detail_url FROM cards WHERE lower(player) = 'orvel tazkin' AND detail_url <> ''
)
UNION ALL
SELECT 'discovered', * FROM copies
WHERE discovered_at >= TIMESTAMPTZ '2025-03-16 00:00:00+00' AND discovered_at < TIMESTAMPTZ '2025-03-17 00:00:00+00'
