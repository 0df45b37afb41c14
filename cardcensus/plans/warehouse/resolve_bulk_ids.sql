WITH accepted AS (
    SELECT DISTINCT record_id, scraped_at, entity, CASE
        WHEN entity = 'categories' AND name IS NOT NULL THEN [name]
        WHEN entity = 'years' AND category_id IS NOT NULL AND regexp_full_match(year, '[0-9]{4}')
            AND year BETWEEN '1800' AND '2100' THEN [category_id::VARCHAR, year]
        WHEN entity = 'sets' AND category_id IS NOT NULL AND year_id IS NOT NULL AND set_name IS NOT NULL
            AND least(num_sets, total_items, 0) = 0 THEN [year_id::VARCHAR, set_name]
        WHEN entity = 'population_reports' AND card_uid IS NOT NULL AND grade_label IS NOT NULL
            AND snapshot_date IS NOT NULL AND population_count BETWEEN 0 AND coalesce(total_graded, population_count)
            THEN [card_uid, grade_label, epoch_us(snapshot_date)::VARCHAR]
    END AS key
    FROM upsert_feed
), records AS (
    SELECT *, row_number() OVER (PARTITION BY entity ORDER BY scraped_at, record_id) AS pos
    FROM accepted WHERE key IS NOT NULL
), stored AS (
    SELECT 'categories' AS entity, [name] AS key, id FROM categories
    UNION ALL SELECT 'years', [category_id::VARCHAR, year::VARCHAR], id FROM category_years
    UNION ALL SELECT 'sets', [year_id::VARCHAR, set_name], id FROM card_sets
), keys AS (
    SELECT entity, key, min(pos) AS first_pos, min(id) AS id FROM records LEFT JOIN stored USING (entity, key) GROUP BY ALL
), numbered AS (
    SELECT *, coalesce(id, (SELECT coalesce(max(id), 0) FROM stored WHERE stored.entity = keys.entity)
        + row_number() OVER (PARTITION BY entity, id ORDER BY first_pos)) AS row_id
    FROM keys
)
SELECT record_id, entity, pos, row_id, id IS NULL AND pos = first_pos AS created
FROM records JOIN numbered USING (entity, key)
