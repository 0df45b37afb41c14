WITH entries AS (SELECT DISTINCT * FROM audit_logs), records AS (SELECT DISTINCT * FROM upsert_feed)
SELECT 'year_range' AS rule, count(*) AS n_rows, count(*) FILTER (year < 1800 OR year > 2100) AS n_bad
FROM category_years
UNION ALL SELECT 'years_required', count(*), count(*) FILTER (category_id IS NULL) FROM category_years
UNION ALL SELECT 'sets_num_sets', count(*), count(*) FILTER (num_sets < 0) FROM card_sets
UNION ALL SELECT 'sets_total_items', count(*), count(*) FILTER (total_items < 0) FROM card_sets
UNION ALL SELECT 'sets_required', count(*), count(*) FILTER (category_id IS NULL OR year_id IS NULL) FROM card_sets
UNION ALL SELECT 'cards_required', count(*), count(*) FILTER (category_id IS NULL OR year_id IS NULL OR set_id IS NULL)
FROM cards
UNION ALL SELECT 'populations_count', count(*), count(*) FILTER (count < 0) FROM populations
UNION ALL SELECT 'populations_total', count(*), count(*) FILTER (total_graded < count) FROM populations
UNION ALL SELECT 'audit_level', count(*),
    count(*) FILTER (level NOT IN ('DEBUG', 'INFO', 'WARNING', 'ERROR', 'CRITICAL')) FROM entries
UNION ALL SELECT 'audit_status_strict', count(*),
    count(*) FILTER (status NOT IN ('SUCCESS', 'FAILURE', 'PARTIAL')) FROM entries
UNION ALL SELECT 'audit_status', count(*),
    count(*) FILTER (status NOT IN ('STARTED', 'SUCCESS', 'FAILURE', 'PARTIAL')) FROM entries
UNION ALL SELECT 'audit_time', count(*), count(*) FILTER (execution_time_ms < 0) FROM entries
UNION ALL SELECT 'totals_figures', count(*), count(*) FILTER (least(num_sets, num_cards, total_items, total_graded) < 0)
FROM records WHERE entity IN ('category_totals', 'year_totals', 'set_totals')
UNION ALL SELECT 'rollup_scope', count(*), count(*) FILTER (scope NOT IN ('sport', 'year', 'set', 'card'))
FROM records WHERE entity = 'totals_rollups'
