-- Fingerprint of each staged snapshot's tracked attributes.
WITH staged AS (
  SELECT program_id, program_title, genre, CASE WHEN regexp_full_match(regexp_replace(program_duration_minutes, '^\s+|\s+$', '', 'g'), '[+-]?\d+') THEN try_cast(regexp_replace(program_duration_minutes, '^\s+|\s+$', '', 'g') AS INTEGER) END AS program_duration_minutes,
         CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(snapshot_date AS DATE) END AS snapshot_date, extracted_at
  FROM program_snapshots
)
SELECT program_id, snapshot_date, program_title, genre, program_duration_minutes,
       md5(concat_ws('|', program_title, genre, CAST(program_duration_minutes AS VARCHAR))) AS row_hash
FROM staged
