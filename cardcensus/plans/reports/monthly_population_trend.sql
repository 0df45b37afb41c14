SELECT date_trunc('month', sn.captured_at AT TIME ZONE 'UTC')::DATE AS month, k.name AS sport,
       count(DISTINCT p.card_uid) AS cards_tracked, avg(p.count) AS avg_population,
       sum(p.count)::BIGINT AS total_population
FROM populations p
JOIN snapshots sn ON sn.id = p.snapshot_id
JOIN cards c ON c.card_uid = p.card_uid
JOIN card_sets s ON s.id = c.set_id
JOIN category_years y ON y.id = s.year_id
JOIN categories k ON k.id = y.category_id
GROUP BY ALL
ORDER BY month, sport
