WITH records AS (
    SELECT DISTINCT record_id, entity,
        coalesce(CASE entity
            WHEN 'categories' THEN name IS NOT NULL
            WHEN 'years' THEN category_id IS NOT NULL AND regexp_full_match(year, '[0-9]{4}')
                AND year BETWEEN '1800' AND '2100'
            WHEN 'sets' THEN category_id IS NOT NULL AND year_id IS NOT NULL AND set_name IS NOT NULL
                AND least(num_sets, total_items, 0) = 0
            WHEN 'cards' THEN card_uid IS NOT NULL AND category_id IS NOT NULL AND year_id IS NOT NULL
                AND set_id IS NOT NULL
            ELSE card_uid IS NOT NULL AND grade_label IS NOT NULL AND snapshot_date IS NOT NULL
                AND population_count BETWEEN 0 AND coalesce(total_graded, population_count)
        END, false) AS accepted,
        CASE entity
            WHEN 'categories' THEN [name]
            WHEN 'years' THEN [category_id::VARCHAR, year]
            WHEN 'sets' THEN [year_id::VARCHAR, set_name]
            WHEN 'cards' THEN [card_uid]
            ELSE [card_uid, grade_label, snapshot_date::VARCHAR]
        END AS key
    FROM upsert_feed
), stored AS (
    SELECT 'categories' AS entity, [name] AS key FROM categories
    UNION ALL SELECT 'years', [category_id::VARCHAR, year::VARCHAR] FROM category_years
    UNION ALL SELECT 'sets', [year_id::VARCHAR, set_name] FROM card_sets
    UNION ALL SELECT 'cards', [card_uid] FROM cards
), given AS (
    SELECT DISTINCT entity, key FROM records WHERE accepted
), tally AS (
    SELECT entity, if(accepted, 'accepted', 'rejected') AS what FROM records
    UNION ALL SELECT entity, 'stored' FROM stored
    UNION ALL SELECT entity, 'inserted' FROM given ANTI JOIN stored USING (entity, key)
    UNION ALL SELECT entity, 'updated' FROM stored SEMI JOIN given USING (entity, key)
)
SELECT entity, count(*) FILTER (what IN ('accepted', 'rejected')) AS records,
       count(*) FILTER (what = 'rejected') AS rejected, count(*) FILTER (what = 'inserted') AS inserted,
       count(*) FILTER (what = 'updated') AS updated, count(*) FILTER (what IN ('stored', 'inserted')) AS rows_after
FROM (SELECT unnest(['categories', 'years', 'sets', 'cards', 'population_reports']) AS entity)
LEFT JOIN tally USING (entity)
GROUP BY entity
