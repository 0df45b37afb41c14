WITH facts AS (
    SELECT k.name AS sport, s.set_name, y.year, c.player, p.count
    FROM populations p
    JOIN cards c ON c.card_uid = p.card_uid
    JOIN card_sets s ON s.id = c.set_id
    JOIN category_years y ON y.id = s.year_id
    JOIN categories k ON k.id = s.category_id
    WHERE p.snapshot_id = (SELECT arg_max(id, captured_at) FROM snapshots)
), bars AS (
    SELECT 'sets' AS chart, sport, set_name AS name, year, sum(count)::BIGINT AS total_population
    FROM facts GROUP BY ALL
    UNION ALL
    SELECT 'players', sport, player, NULL, sum(count)::BIGINT FROM facts WHERE player IS NOT NULL GROUP BY ALL
)
SELECT chart, sport,
       (row_number() OVER (PARTITION BY chart, sport ORDER BY total_population DESC, name, year))::INT AS place,
       name, year, total_population,
       coalesce(total_population / nullif(sum(total_population) OVER (PARTITION BY chart, sport), 0), 0) AS share
FROM bars
QUALIFY place <= 10
