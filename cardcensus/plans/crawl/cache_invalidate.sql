SELECT page_kind, url, cached_at, CASE
    WHEN page_kind = 'years' AND url = 'https://slabs.example/pop-report/Baseball' THEN 'invalidated'
    WHEN page_kind = 'sets' THEN 'cleared'
    WHEN (epoch_us((SELECT max(requested_at) FROM page_fetches)) - epoch_us(cached_at)) / 1e6
        >= CASE page_kind WHEN 'categories' THEN 86400 WHEN 'years' THEN 43200 WHEN 'cards' THEN 7200 ELSE 3600 END
        THEN 'expired'
    ELSE 'kept'
END AS action
FROM (SELECT page_kind, url, max(requested_at) AS cached_at FROM page_fetches WHERE html <> '' GROUP BY ALL)
