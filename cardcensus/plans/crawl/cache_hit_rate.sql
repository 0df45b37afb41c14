WITH RECURSIVE requests AS (
    SELECT crawl_id, page_kind, url, epoch_us(requested_at) AS micros, html <> '' AS loaded,
           1e6 * CASE page_kind WHEN 'categories' THEN 86400 WHEN 'years' THEN 43200 WHEN 'sets' THEN 21600
                                WHEN 'cards' THEN 7200 ELSE 3600 END AS lifetime,
           row_number() OVER (PARTITION BY page_kind, url ORDER BY requested_at, fetch_id) AS turn
    FROM (SELECT DISTINCT * FROM page_fetches)
), replay AS (
    SELECT crawl_id, page_kind, url, turn, false AS hit, if(loaded, micros, NULL) AS entry
    FROM requests WHERE turn = 1
    UNION ALL
    SELECT r.crawl_id, r.page_kind, r.url, r.turn, r.micros - p.entry < r.lifetime,
           CASE WHEN r.micros - p.entry < r.lifetime THEN p.entry WHEN r.loaded THEN r.micros END
    FROM replay p JOIN requests r ON r.page_kind = p.page_kind AND r.url = p.url AND r.turn = p.turn + 1
)
SELECT crawl_id, page_kind, count(*) AS lookups, count(*) FILTER (hit) AS hits, hits / lookups AS hit_rate
FROM replay
GROUP BY crawl_id, page_kind
