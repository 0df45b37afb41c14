WITH records AS (
    SELECT *, (scraped_at, record_id) AS turn, list_filter(coalesce(omitted, []), lambda x: x IS NOT NULL) AS absent
    FROM grade_rows
    WHERE cert_number <> '' AND regexp_full_match(year, '[0-9]{4}')
      AND (grade IS NULL OR regexp_full_match(grade, '[0-9]+(\.[0-9])?'))
)
SELECT sport, year, set_title, card_name, cert_number, last(card_url ORDER BY turn) AS card_url,
       last(rank ORDER BY turn) FILTER ('rank' NOT IN absent) AS rank,
       last(grade ORDER BY turn) FILTER ('grade' NOT IN absent) AS grade,
       last(report_url ORDER BY turn) FILTER ('report_url' NOT IN absent) AS report_url,
       last(rank_by_grade ORDER BY turn) FILTER ('rank_by_grade' NOT IN absent) AS rank_by_grade,
       last(chronology ORDER BY turn) FILTER ('chronology' NOT IN absent) AS chronology,
       last(chron_by_grade ORDER BY turn) FILTER ('chron_by_grade' NOT IN absent) AS chron_by_grade,
       last(completed_date_raw ORDER BY turn) FILTER ('completed_date_raw' NOT IN absent) AS completed_date_raw,
       last(completed_date_iso ORDER BY turn) FILTER ('completed_date_iso' NOT IN absent) AS completed_date_iso,
       min(scraped_at) AS discovered_at
FROM records
GROUP BY sport, year, set_title, card_name, cert_number
