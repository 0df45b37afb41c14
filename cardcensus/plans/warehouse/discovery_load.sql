WITH records AS (
    SELECT entity, sport, year, if(entity = 'years_index', NULL, set_title) AS set_title,
           if(entity = 'cards_per_set', card_name, NULL) AS card_name, page_url,
           if(entity = 'years_index', NULL, urls) AS urls, if(entity = 'years_index', NULL, metrics) AS metrics,
           scraped_at, record_id
    FROM upsert_feed f
    WHERE sport IS NOT NULL AND page_url IS NOT NULL AND regexp_full_match(year, '[0-9]{4}')
      AND (entity = 'years_index' OR f.set_title IS NOT NULL AND f.urls IS NOT NULL
           AND (entity = 'sets_per_year' OR entity = 'cards_per_set' AND f.card_name IS NOT NULL))
), loaded AS (
    SELECT * EXCLUDE (scraped_at, record_id), min(scraped_at) OVER same_key AS discovered_at
    FROM records
    WINDOW same_key AS (PARTITION BY entity, sport, year, set_title, card_name)
    QUALIFY row_number() OVER (same_key ORDER BY scraped_at DESC, record_id DESC) = 1
)
SELECT *, CASE entity
    WHEN 'years_index' THEN sport IN (SELECT name FROM categories)
    WHEN 'sets_per_year' THEN [sport, year] IN (SELECT [sport, year] FROM loaded WHERE entity = 'years_index')
    ELSE [sport, year, set_title] IN (SELECT [sport, year, set_title] FROM loaded WHERE entity = 'sets_per_year')
END AS has_parent
FROM loaded
