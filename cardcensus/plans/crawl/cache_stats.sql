WITH entries AS (
    SELECT DISTINCT ON (page_kind, url) page_kind, strlen(html) AS bytes,
           (epoch_us((SELECT max(requested_at) FROM page_fetches)) - epoch_us(requested_at)) / 1e6 AS age,
           CASE page_kind WHEN 'categories' THEN 86400 WHEN 'years' THEN 43200 WHEN 'sets' THEN 21600
                          WHEN 'cards' THEN 7200 ELSE 3600 END AS lifetime
    FROM page_fetches
    WHERE html <> ''
    ORDER BY requested_at DESC, fetch_id DESC
)
SELECT page_kind, count(*) AS total_entries, count(*) FILTER (age < lifetime) AS valid_entries,
       count(*) FILTER (age >= lifetime) AS invalid_entries, count(*) FILTER (age < 3600) AS valid_default,
       sum(bytes) / 1048576 AS size_mb
FROM entries
GROUP BY page_kind
