WITH counted AS (
    SELECT k.name AS sport, k.is_active, count(DISTINCT c.id) AS total_cards,
           count(DISTINCT s.id) AS total_sets, count(DISTINCT y.id) AS total_years
    FROM categories k
    LEFT JOIN category_years y ON y.category_id = k.id
    LEFT JOIN card_sets s ON s.year_id = y.id
    LEFT JOIN cards c ON c.set_id = s.id
    GROUP BY k.id, k.name, k.is_active
)
SELECT *, coalesce(total_sets / nullif(sum(total_sets) OVER (), 0), 0) AS set_share
FROM counted
ORDER BY total_cards DESC, sport
