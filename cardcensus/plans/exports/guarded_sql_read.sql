SELECT b.*, (
    SELECT count(*)
    FROM cards c
    JOIN card_sets s ON s.id = c.set_id
    JOIN category_years y ON y.id = s.year_id
    JOIN categories k ON k.id = y.category_id
    WHERE k.name = b.sport AND y.year BETWEEN b.first_year AND b.last_year
) AS card_count
FROM (VALUES ('Baseball', 1990, 1999), ('Hockey', 2000, 2009), ('Baseball'' OR ''1''=''1', 1990, 1999))
    b(sport, first_year, last_year)
