SELECT s.set_name, y.year, k.name AS sport, count(DISTINCT c.id) AS card_count, avg(p.count) AS avg_population,
       max(p.count) AS max_population, min(p.count) AS min_population
FROM populations p
JOIN cards c ON c.card_uid = p.card_uid
JOIN card_sets s ON s.id = c.set_id
JOIN category_years y ON y.id = s.year_id
JOIN categories k ON k.id = s.category_id
WHERE p.snapshot_id = (SELECT arg_max(id, captured_at) FROM snapshots)
GROUP BY ALL
ORDER BY avg_population DESC, s.set_name, y.year, sport
