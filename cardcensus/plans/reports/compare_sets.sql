SELECT s.set_name, g.grade_label, count(DISTINCT c.id) AS card_count, avg(p.count) AS avg_population,
       sum(p.count)::BIGINT AS total_population
FROM populations p
JOIN grades g ON g.id = p.grade_id
JOIN cards c ON c.card_uid = p.card_uid
JOIN card_sets s ON s.id = c.set_id
JOIN category_years y ON y.id = s.year_id
JOIN categories k ON k.id = y.category_id
WHERE p.snapshot_id = (SELECT arg_max(id, captured_at) FROM snapshots)
  AND k.name = 'Baseball' AND y.year = 1987 AND s.set_name IN ('Brelmoor', 'Kestrova')
GROUP BY ALL
ORDER BY s.set_name, g.grade_label
