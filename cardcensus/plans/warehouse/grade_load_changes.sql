WITH arrived AS (
    SELECT *, strftime(max(scraped_at) OVER (ORDER BY record_id) AT TIME ZONE 'UTC', '%Y_%m') AS arrived_in,
           (scraped_at, record_id) AS turn, list_filter(coalesce(omitted, []), lambda x: x IS NOT NULL) AS absent
    FROM grade_rows
), after_load AS (
    SELECT load_month, sport, year, set_title, card_name, cert_number, [
               last(card_url ORDER BY turn),
               last(rank ORDER BY turn) FILTER ('rank' NOT IN absent),
               last(grade ORDER BY turn) FILTER ('grade' NOT IN absent),
               last(report_url ORDER BY turn) FILTER ('report_url' NOT IN absent),
               last(rank_by_grade ORDER BY turn) FILTER ('rank_by_grade' NOT IN absent),
               last(chronology ORDER BY turn) FILTER ('chronology' NOT IN absent),
               last(chron_by_grade ORDER BY turn) FILTER ('chron_by_grade' NOT IN absent),
               last(completed_date_raw ORDER BY turn) FILTER ('completed_date_raw' NOT IN absent),
               last(completed_date_iso::VARCHAR ORDER BY turn) FILTER ('completed_date_iso' NOT IN absent),
               min(scraped_at)::VARCHAR
           ] AS now
    FROM arrived JOIN (SELECT DISTINCT arrived_in AS load_month FROM arrived) ON arrived_in <= load_month
    WHERE cert_number <> '' AND regexp_full_match(year, '[0-9]{4}')
      AND (grade IS NULL OR regexp_full_match(grade, '[0-9]+(\.[0-9])?'))
    GROUP BY load_month, sport, year, set_title, card_name, cert_number
), compared AS (
    SELECT *, lag(now) OVER (PARTITION BY sport, year, set_title, card_name, cert_number ORDER BY load_month) AS was
    FROM after_load
)
SELECT load_month, sport, year, set_title, card_name, cert_number, if(was IS NULL, 'inserted', 'updated') AS action,
       CASE WHEN was IS NOT NULL THEN array_to_string(list_filter(
           ['card_url', 'rank', 'grade', 'report_url', 'rank_by_grade', 'chronology', 'chron_by_grade',
            'completed_date_raw', 'completed_date_iso', 'discovered_at'],
           lambda field, nth: now[nth] IS DISTINCT FROM was[nth]), ',') END AS changed,
       was[3] AS old_grade, now[3] AS grade
FROM compared
WHERE now IS DISTINCT FROM was
