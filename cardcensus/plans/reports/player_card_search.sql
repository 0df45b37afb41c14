SELECT c.card_uid, p.snapshot_id, g.grade_label, c.player, c.card_number, s.set_name, y.year,
       p.count AS population_count
FROM cards c
JOIN card_sets s ON s.id = c.set_id
JOIN category_years y ON y.id = s.year_id
JOIN populations p ON p.card_uid = c.card_uid
JOIN grades g ON g.id = p.grade_id
WHERE c.player ILIKE '%Orvel Tazkin%'
ORDER BY y.year, s.set_name, c.card_number NULLS LAST, c.card_uid, p.snapshot_id, g.grade_label
