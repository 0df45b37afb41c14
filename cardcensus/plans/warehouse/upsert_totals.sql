WITH records AS (
    SELECT DISTINCT entity, scraped_at, record_id,
           CASE entity WHEN 'category_totals' THEN category_id WHEN 'year_totals' THEN year_id
                       WHEN 'set_totals' THEN set_id END AS parent_id,
           if(entity = 'set_totals', num_cards, num_sets) AS num_children, total_items, total_graded
    FROM upsert_feed
), states AS (
    SELECT entity, parent_id, scraped_at, record_id,
           [last_value(num_children IGNORE NULLS) OVER so_far, last_value(total_items IGNORE NULLS) OVER so_far,
            last_value(total_graded IGNORE NULLS) OVER so_far] AS figures
    FROM records
    WHERE parent_id IS NOT NULL AND least(num_children, total_items, total_graded, 0) = 0
    WINDOW so_far AS (PARTITION BY entity, parent_id ORDER BY scraped_at, record_id)
), changes AS (
    SELECT * FROM states
    QUALIFY figures IS DISTINCT FROM lag(figures) OVER (PARTITION BY entity, parent_id ORDER BY scraped_at, record_id)
)
SELECT entity, parent_id, figures[1] AS num_children, figures[2] AS total_items, figures[3] AS total_graded,
       scraped_at AS last_updated
FROM changes
QUALIFY row_number() OVER (PARTITION BY entity, parent_id ORDER BY scraped_at DESC, record_id DESC) = 1
