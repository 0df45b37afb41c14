WITH monthly AS (
    SELECT p.card_uid, date_trunc('month', sn.captured_at AT TIME ZONE 'UTC') AS month, avg(p.count) AS y
    FROM populations p
    JOIN snapshots sn ON sn.id = p.snapshot_id
    JOIN cards c ON c.card_uid = p.card_uid
    GROUP BY ALL
), lines AS (
    SELECT card_uid, count(*)::INT AS months, regr_slope(y, x) AS slope, avg(x) AS mean_x, avg(y) AS mean_y,
           (SELECT date_trunc('month', max(captured_at) AT TIME ZONE 'UTC') + INTERVAL 1 MONTH FROM snapshots)::DATE
               AS forecast_month
    FROM (SELECT *, 12 * year(month) + month(month) AS x FROM monthly)
    GROUP BY card_uid
    HAVING count(*) >= 3
)
SELECT card_uid, months, slope, forecast_month,
       mean_y + slope * (12 * year(forecast_month) + month(forecast_month) - mean_x) AS forecast
FROM lines
