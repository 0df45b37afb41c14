WITH versions AS (
    SELECT DISTINCT ON (url, is_old) url, requested_at < TIMESTAMPTZ '2025-03-29 00:00:00+00' AS is_old,
           md5(html) AS checksum
    FROM page_fetches
    WHERE html <> ''
    ORDER BY requested_at DESC, fetch_id DESC
)
SELECT url, o.checksum AS old_checksum, n.checksum AS new_checksum,
       CASE WHEN o.checksum IS NULL THEN 'new' WHEN n.checksum IS NULL THEN 'vanished'
            WHEN o.checksum = n.checksum THEN 'unchanged' ELSE 'changed' END AS change
FROM (FROM versions WHERE is_old) o FULL JOIN (FROM versions WHERE NOT is_old) n USING (url)
