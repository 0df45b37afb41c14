SELECT g.grade_label, sum(p.count)::BIGINT AS total_population
FROM populations p
JOIN grades g ON g.id = p.grade_id
JOIN cards c ON c.card_uid = p.card_uid
JOIN card_sets s ON s.id = c.set_id
JOIN category_years y ON y.id = s.year_id
JOIN categories k ON k.id = y.category_id
WHERE k.name = 'Hockey'
GROUP BY ALL
ORDER BY total_population DESC, g.grade_label
