SELECT card_uid, grade_label, snapshot_date, population_count, total_graded
FROM upsert_feed
WHERE entity = 'population_reports' AND card_uid IS NOT NULL AND grade_label IS NOT NULL
  AND population_count BETWEEN 0 AND coalesce(total_graded, population_count)
  AND snapshot_date BETWEEN TIMESTAMPTZ '2024-01-01 00:00:00+00' AND TIMESTAMPTZ '2024-12-31 00:00:00+00'
QUALIFY row_number() OVER (
    PARTITION BY card_uid, grade_label, snapshot_date ORDER BY scraped_at DESC, record_id DESC) = 1
