-- Current metadata of every program in the dimension.
WITH staged AS (
  SELECT program_id, program_title, genre, CASE WHEN regexp_full_match(regexp_replace(program_duration_minutes, '^\s+|\s+$', '', 'g'), '[+-]?\d+') THEN try_cast(regexp_replace(program_duration_minutes, '^\s+|\s+$', '', 'g') AS INTEGER) END AS program_duration_minutes,
         CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(snapshot_date AS DATE) END AS snapshot_date, extracted_at
  FROM program_snapshots
),
deduplicated AS (
  SELECT DISTINCT program_id, program_title, genre, program_duration_minutes, snapshot_date
  FROM staged WHERE snapshot_date IS NOT NULL
),
accepted AS (
  SELECT * FROM deduplicated QUALIFY count(*) OVER (PARTITION BY program_id, snapshot_date) = 1
),
compared AS (
  SELECT *, lag(snapshot_date) OVER w AS previous_snapshot_date,
         (lag(program_title) OVER w IS NOT DISTINCT FROM program_title
          AND lag(genre) OVER w IS NOT DISTINCT FROM genre
          AND lag(program_duration_minutes) OVER w IS NOT DISTINCT FROM program_duration_minutes) AS unchanged
  FROM accepted WINDOW w AS (PARTITION BY program_id ORDER BY snapshot_date)
),
changes AS (
  SELECT program_id, snapshot_date, program_title, genre, program_duration_minutes, previous_snapshot_date
  FROM compared WHERE previous_snapshot_date IS NULL OR NOT unchanged
),
dimension AS (
  SELECT md5(program_id || '-' || strftime(snapshot_date, '%Y-%m-%d')) AS program_sk, program_id, program_title, genre,
         program_duration_minutes, snapshot_date AS valid_from,
         coalesce(CAST(lead(snapshot_date) OVER w - 1 AS DATE), DATE '9999-12-31') AS valid_to,
         lead(snapshot_date) OVER w IS NULL AS is_current
  FROM changes WINDOW w AS (PARTITION BY program_id ORDER BY snapshot_date)
)
SELECT program_id, program_title, genre, program_duration_minutes FROM dimension WHERE is_current
