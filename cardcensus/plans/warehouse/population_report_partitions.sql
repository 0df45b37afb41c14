WITH held AS (
    SELECT date_trunc('month', snapshot_date AT TIME ZONE 'UTC')::TIMESTAMP AS month,
           count(DISTINCT (card_uid, grade_label, snapshot_date)) AS row_count
    FROM upsert_feed
    WHERE entity = 'population_reports' AND card_uid IS NOT NULL AND grade_label IS NOT NULL
      AND snapshot_date IS NOT NULL AND population_count BETWEEN 0 AND coalesce(total_graded, population_count)
    GROUP BY ALL
), coming AS (
    SELECT now + to_months(unnest(range(12))::INT) AS month
    FROM (SELECT date_trunc('month', max(captured_at) AT TIME ZONE 'UTC')::TIMESTAMP AS now FROM snapshots)
    WHERE now IS NOT NULL
)
SELECT strftime(month, 'population_reports_%Y_%m') AS partition_name, month AT TIME ZONE 'UTC' AS range_start,
       (month + INTERVAL 1 MONTH) AT TIME ZONE 'UTC' AS range_end, coalesce(row_count, 0) AS row_count
FROM held FULL JOIN coming USING (month)
