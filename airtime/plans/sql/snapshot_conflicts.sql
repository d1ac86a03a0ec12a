-- Program-days whose snapshots disagree.
WITH staged AS (
  SELECT program_id, program_title, genre, CASE WHEN regexp_full_match(regexp_replace(program_duration_minutes, '^\s+|\s+$', '', 'g'), '[+-]?\d+') THEN try_cast(regexp_replace(program_duration_minutes, '^\s+|\s+$', '', 'g') AS INTEGER) END AS program_duration_minutes,
         CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(snapshot_date AS DATE) END AS snapshot_date, extracted_at
  FROM program_snapshots
)
SELECT program_id, snapshot_date, count(DISTINCT (program_title, genre, program_duration_minutes))::BIGINT AS distinct_values, count(*)::BIGINT AS rows
FROM staged GROUP BY program_id, snapshot_date HAVING count(DISTINCT (program_title, genre, program_duration_minutes)) >= 2
