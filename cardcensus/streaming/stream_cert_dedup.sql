SELECT sport, year, set_title, card_name, cert_number, record_id, scraped_at, grade
FROM grade_rows
WHERE cert_number <> ''
QUALIFY row_number() OVER (PARTITION BY sport, year, set_title, card_name, cert_number ORDER BY record_id) = 1
