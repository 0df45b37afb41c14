WITH keyed AS (
    SELECT *, page_kind || ':' || page_kind || '_' || CASE page_kind
        WHEN 'categories' THEN 'all'
        WHEN 'card_details' THEN md5(url)
        ELSE url.regexp_replace('(?s)^.*?/pop-report/', '').regexp_replace('/', '_').regexp_replace('/', '_')
    END AS cache_key
    FROM page_fetches
    WHERE html <> ''
)
SELECT cache_key, md5(cache_key) AS key_hash, page_kind, requested_at AS cached_at, md5(html) AS checksum,
       strlen(html) AS size_bytes
FROM keyed
QUALIFY row_number() OVER (PARTITION BY cache_key ORDER BY requested_at DESC, fetch_id DESC) = 1
