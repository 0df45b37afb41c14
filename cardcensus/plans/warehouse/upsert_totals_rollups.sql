SELECT scope, sport, year, set_title, card_name, coalesce(metrics, '{}') AS metrics, scraped_at AS computed_at
FROM upsert_feed
WHERE entity = 'totals_rollups' AND sport IS NOT NULL AND scope IN ('sport', 'year', 'set', 'card')
  AND (year IS NULL OR regexp_full_match(year, '[0-9]{4}'))
QUALIFY row_number() OVER (
    PARTITION BY scope, sport, year, set_title, card_name ORDER BY scraped_at DESC, record_id DESC) = 1
