WITH given AS (
    SELECT year_id, set_name, first(category_id ORDER BY scraped_at, record_id) AS category_id,
           last(num_sets ORDER BY scraped_at, record_id) AS last_sets,
           last(total_items ORDER BY scraped_at, record_id) AS last_items,
           last(num_sets ORDER BY scraped_at, record_id) FILTER (num_sets IS NOT NULL) AS known_sets,
           last(total_items ORDER BY scraped_at, record_id) FILTER (total_items IS NOT NULL) AS known_items,
           max(scraped_at) AS scraped_at
    FROM upsert_feed
    WHERE entity = 'sets' AND category_id IS NOT NULL AND year_id IS NOT NULL AND set_name IS NOT NULL
      AND least(num_sets, total_items, 0) = 0
    GROUP BY year_id, set_name
), paired AS (
    SELECT unnest(['patch', 'overwrite']) AS policy, s.id, year_id, set_name,
           if(s.id IS NULL, g.category_id, s.category_id) AS category_id, s.num_sets, s.total_items, s.is_active,
           s.updated_at, g.last_sets, g.last_items, g.known_sets, g.known_items, g.scraped_at
    FROM card_sets s FULL JOIN given g USING (year_id, set_name)
)
SELECT policy, id AS stored_id, year_id, set_name, category_id,
       if(policy = 'overwrite' AND scraped_at IS NOT NULL, last_sets, coalesce(known_sets, num_sets)) AS num_sets,
       if(policy = 'overwrite' AND scraped_at IS NOT NULL, last_items, coalesce(known_items, total_items))
           AS total_items,
       coalesce(is_active, true) AS is_active, coalesce(scraped_at, updated_at) AS updated_at
FROM paired
