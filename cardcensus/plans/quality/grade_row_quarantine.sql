SELECT DISTINCT record_id, year, grade, cert_number,
       concat_ws(',',
           if(cert_number IS NULL OR cert_number = '', 'cert_missing', NULL),
           if(NOT regexp_full_match(year, '[0-9]{4}'), 'year_format', NULL),
           if(NOT regexp_full_match(grade, '[0-9]+(\.[0-9])?'), 'grade_format', NULL)) AS reasons
FROM grade_rows
WHERE reasons <> ''
