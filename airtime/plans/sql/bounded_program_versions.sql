-- Typed program versions with both bounds in 1900-01-01..2100-01-01.
WITH versions AS (
  SELECT program_id, title AS program_title, genre, CASE WHEN regexp_full_match(regexp_replace(duration_minutes, '^\s+|\s+$', '', 'g'), '[+-]?\d+') THEN try_cast(regexp_replace(duration_minutes, '^\s+|\s+$', '', 'g') AS INTEGER) END AS program_duration_minutes,
         production_year, CASE WHEN regexp_full_match(valid_from, '\d{4}-\d{2}-\d{2}') THEN try_cast(valid_from AS DATE) END AS valid_from, CASE WHEN regexp_full_match(valid_to, '\d{4}-\d{2}-\d{2}') THEN try_cast(valid_to AS DATE) END AS valid_to
  FROM program_metadata
)
SELECT * FROM versions WHERE valid_from BETWEEN DATE '1900-01-01' AND DATE '2100-01-01' AND valid_to BETWEEN DATE '1900-01-01' AND DATE '2100-01-01'
