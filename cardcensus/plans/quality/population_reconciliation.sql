WITH counted AS (
    SELECT c.card_uid,
           (SELECT sum(count)::BIGINT FROM populations p WHERE p.card_uid = c.card_uid
              AND snapshot_id = (SELECT arg_max(id, captured_at) FROM snapshots)) AS published,
           (SELECT count(DISTINCT g.cert_number) FROM grade_rows g
            WHERE g.cert_number <> '' AND split_part(g.card_url, '?', 1) = nullif(c.detail_url, '')) AS scraped
    FROM cards c
)
SELECT *, published - scraped AS gap,
       CASE WHEN gap IS NULL THEN 'unpublished' WHEN gap = 0 THEN 'match' WHEN gap > 0 THEN 'copies_missing'
            ELSE 'copies_extra' END AS verdict
FROM counted
