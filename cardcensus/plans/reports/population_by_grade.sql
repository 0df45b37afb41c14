SELECT g.grade_label, g.grade_value, sum(p.count)::BIGINT AS total_population,
       count(DISTINCT p.card_uid) AS unique_cards, avg(p.count) AS avg_population_per_card
FROM populations p
JOIN grades g ON g.id = p.grade_id
WHERE p.snapshot_id = (SELECT arg_max(id, captured_at) FROM snapshots)
GROUP BY ALL
ORDER BY total_population DESC, g.grade_value DESC NULLS LAST, g.grade_label
