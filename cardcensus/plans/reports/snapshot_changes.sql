SELECT p.card_uid, p.grade_id, sn.captured_at, lag(sn.captured_at) OVER by_time AS prev_captured_at,
       p.count AS population_count, lag(p.count) OVER by_time AS prev_count,
       p.count::BIGINT - lag(p.count) OVER by_time AS change
FROM populations p
JOIN snapshots sn ON sn.id = p.snapshot_id
WINDOW by_time AS (PARTITION BY p.card_uid, p.grade_id ORDER BY sn.captured_at)
QUALIFY change <> 0
