SELECT k.name AS sport,
       avg(p.count) FILTER (y.year < 1980) AS before_1980,
       avg(p.count) FILTER (y.year BETWEEN 1980 AND 1989) AS y1980s,
       avg(p.count) FILTER (y.year BETWEEN 1990 AND 1999) AS y1990s,
       avg(p.count) FILTER (y.year BETWEEN 2000 AND 2009) AS y2000s,
       avg(p.count) FILTER (y.year BETWEEN 2010 AND 2019) AS y2010s,
       avg(p.count) FILTER (y.year >= 2020) AS from_2020
FROM populations p
JOIN cards c ON c.card_uid = p.card_uid
JOIN card_sets s ON s.id = c.set_id
JOIN category_years y ON y.id = s.year_id
JOIN categories k ON k.id = s.category_id
WHERE p.snapshot_id = (SELECT arg_max(id, captured_at) FROM snapshots)
GROUP BY ALL
