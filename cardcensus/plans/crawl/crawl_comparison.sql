WITH lost AS (
    SELECT crawl_id, url FROM page_fetches WHERE page_kind <> 'card_details'
    EXCEPT SELECT crawl_id, url FROM page_fetches WHERE html <> ''
), crawls AS (
    SELECT crawl_id, count(DISTINCT url) FILTER (page_kind = 'card_details' AND html <> '') AS cards,
           (epoch_us(max(requested_at)) - epoch_us(min(requested_at))) / 1e6 AS runtime_seconds,
           crawl_id NOT IN (SELECT crawl_id FROM lost) AS success
    FROM page_fetches
    GROUP BY crawl_id
), good AS (
    SELECT crawl_id, runtime_seconds AS seconds FROM crawls WHERE success
)
SELECT crawl_id, cards, runtime_seconds, cards / nullif(runtime_seconds, 0) AS cards_per_second, success,
       crawl_id IN (SELECT crawl_id FROM good ORDER BY seconds, crawl_id LIMIT 1) AS is_fastest,
       crawl_id IN (SELECT crawl_id FROM good ORDER BY seconds DESC, crawl_id LIMIT 1) AS is_slowest,
       (SELECT 100 * (max(seconds) - min(seconds)) / nullif(max(seconds), 0) FROM good HAVING count(*) > 1)
           AS improvement_pct
FROM crawls
