WITH accepted AS (
    SELECT * FROM upsert_feed
    WHERE entity = 'population_reports' AND card_uid IS NOT NULL AND grade_label IS NOT NULL
      AND snapshot_date IS NOT NULL AND population_count >= 0 AND (total_graded < population_count) IS NOT TRUE
), history AS (
    SELECT * FROM (
        SELECT 1 AS step, * FROM accepted WHERE scraped_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
        UNION ALL SELECT 2, * FROM accepted
        UNION ALL SELECT 3, * FROM accepted WHERE card_uid IN (SELECT card_uid FROM cards)
    )
    QUALIFY row_number() OVER (
        PARTITION BY step, card_uid, grade_label, snapshot_date ORDER BY scraped_at DESC, record_id DESC
    ) = 1
)
SELECT step, strftime(timezone('UTC', snapshot_date), '%Y_%m') AS snapshot_month, grade_label, count(*) AS reports,
       sum(population_count)::BIGINT AS population, coalesce(sum(total_graded), 0)::BIGINT AS total_graded
FROM history
GROUP BY ALL
