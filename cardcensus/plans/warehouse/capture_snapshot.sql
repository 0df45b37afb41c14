WITH copies AS (
    SELECT DISTINCT ON (sport, year, set_title, card_name, cert_number) grade, card_url
    FROM grade_rows
    WHERE grade IS NOT NULL AND cert_number <> ''
    ORDER BY scraped_at DESC, record_id DESC
)
SELECT (SELECT coalesce(max(id), 0) + 1 FROM snapshots) AS snapshot_id, c.card_uid, g.id AS grade_id,
       count(*)::INT AS count, (sum(count(*)) OVER (PARTITION BY c.card_uid))::INT AS total_graded
FROM copies
JOIN grades g ON g.grade_label = copies.grade
JOIN cards c ON c.detail_url = split_part(copies.card_url, '?', 1) AND c.detail_url <> ''
GROUP BY c.card_uid, g.id
