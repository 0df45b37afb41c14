WITH monthly AS (
    SELECT p.card_uid, date_trunc('month', sn.captured_at AT TIME ZONE 'UTC')::DATE AS month,
           avg(p.count) AS avg_population
    FROM populations p
    JOIN snapshots sn ON sn.id = p.snapshot_id
    JOIN cards c ON c.card_uid = p.card_uid
    GROUP BY ALL
), later AS (
    SELECT * FROM monthly QUALIFY row_number() OVER (PARTITION BY card_uid ORDER BY month) > 1
)
SELECT *, lag(avg_population) OVER by_month AS prev_month_population,
       avg_population - lag(avg_population) OVER by_month AS population_change
FROM later
WINDOW by_month AS (PARTITION BY card_uid ORDER BY month)
