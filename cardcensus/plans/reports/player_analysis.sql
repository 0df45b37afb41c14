SELECT c.player, k.name AS sport, count(DISTINCT c.id) AS total_cards, count(DISTINCT s.set_name) AS unique_sets,
       avg(p.count) AS avg_population, sum(p.count)::BIGINT AS total_population
FROM populations p
JOIN cards c ON c.card_uid = p.card_uid
JOIN card_sets s ON s.id = c.set_id
JOIN category_years y ON y.id = s.year_id
JOIN categories k ON k.id = s.category_id
WHERE p.snapshot_id = (SELECT arg_max(id, captured_at) FROM snapshots) AND c.player IS NOT NULL
GROUP BY ALL
HAVING total_cards > 1
ORDER BY total_population DESC, c.player, sport
