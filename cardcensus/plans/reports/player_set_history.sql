SELECT c.card_uid, sn.captured_at, g.grade_label, p.count AS population_count
FROM cards c
JOIN card_sets s ON s.id = c.set_id
JOIN category_years y ON y.id = s.year_id
JOIN populations p ON p.card_uid = c.card_uid
JOIN grades g ON g.id = p.grade_id
JOIN snapshots sn ON sn.id = p.snapshot_id
WHERE c.player = 'Orvel Tazkin' AND s.set_name = 'Zorvane' AND y.year = 1989
ORDER BY sn.captured_at, g.grade_label, c.card_uid
