-- Program days whose metadata differs between a dimension built at that day's run and one built from all snapshots.
WITH sessions AS (
  SELECT content_id AS program_id, CAST(start_time_ts AS DATE) AS event_date, count(*) AS sessions
  FROM {{validated_events}} WHERE is_valid AND start_time_ts IS NOT NULL AND content_id IS NOT NULL GROUP BY ALL
),
staged AS (SELECT * FROM {{staged_program_snapshots}} WHERE snapshot_date IS NOT NULL),
known AS (
  SELECT DISTINCT d.event_date, s.program_id, s.program_title, s.genre, s.program_duration_minutes, s.snapshot_date
  FROM (SELECT DISTINCT event_date FROM sessions) d JOIN staged s ON s.extracted_at <= CAST(d.event_date + 1 AS TIMESTAMP) + INTERVAL 3 HOUR
),
accepted AS (SELECT * FROM known QUALIFY count(*) OVER (PARTITION BY event_date, program_id, snapshot_date) = 1),
loaded AS (
  SELECT * FROM accepted WHERE snapshot_date <= event_date
  QUALIFY row_number() OVER (PARTITION BY event_date, program_id ORDER BY snapshot_date DESC) = 1
),
compared AS (
  SELECT s.program_id, s.event_date, s.sessions, l.program_title AS loaded_title, l.genre AS loaded_genre, l.program_duration_minutes AS loaded_duration_minutes,
         f.program_title AS final_title, f.genre AS final_genre, f.program_duration_minutes AS final_duration_minutes
  FROM sessions s LEFT JOIN loaded l ON s.program_id = l.program_id AND s.event_date = l.event_date
  LEFT JOIN {{program_dimension_build}} f ON s.program_id = f.program_id AND s.event_date BETWEEN f.valid_from AND f.valid_to
)
SELECT * FROM compared
WHERE (loaded_title, loaded_genre, loaded_duration_minutes) IS DISTINCT FROM (final_title, final_genre, final_duration_minutes)
