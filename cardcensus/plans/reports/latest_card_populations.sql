SELECT c.card_uid, g.grade_label, c.player, c.card_number, s.set_name, y.year, k.name AS sport,
       p.count AS population_count, p.total_graded, sn.captured_at
FROM populations p
JOIN snapshots sn ON sn.id = p.snapshot_id
JOIN grades g ON g.id = p.grade_id
JOIN cards c ON c.card_uid = p.card_uid
JOIN card_sets s ON s.id = c.set_id
JOIN category_years y ON y.id = c.year_id
JOIN categories k ON k.id = c.category_id
WHERE sn.captured_at = (SELECT max(captured_at) FROM snapshots)
