WITH entries AS (
    SELECT DISTINCT ON (url) url, requested_at, html,
           requested_at > (SELECT max(requested_at) FROM page_fetches) - INTERVAL 3600 SECONDS AS is_fresh
    FROM page_fetches
    WHERE page_kind = 'card_details' AND html <> ''
    ORDER BY requested_at DESC, fetch_id DESC
)
SELECT card_uid, detail_url AS url, CASE is_fresh WHEN true THEN 'hit' WHEN false THEN 'expired' ELSE 'miss' END
           AS outcome,
       requested_at AS cached_at, if(is_fresh, md5(html), NULL) AS checksum
FROM cards LEFT JOIN entries e ON e.url = detail_url
WHERE detail_url <> ''
