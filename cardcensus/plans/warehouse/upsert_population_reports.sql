SELECT card_uid, grade_label, snapshot_date,
       last(population_count ORDER BY scraped_at, record_id) AS population_count,
       last(total_graded ORDER BY scraped_at, record_id) AS total_graded,
       min(scraped_at) AS created_at, max(scraped_at) AS updated_at,
       strftime(snapshot_date AT TIME ZONE 'UTC', '%Y_%m') AS snapshot_month
FROM upsert_feed
WHERE entity = 'population_reports' AND card_uid IS NOT NULL AND grade_label IS NOT NULL
  AND snapshot_date IS NOT NULL AND population_count BETWEEN 0 AND coalesce(total_graded, population_count)
GROUP BY card_uid, grade_label, snapshot_date
