-- Valid viewing enriched from the snapshot-built dimension.
WITH typed_events AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(start_time, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(substr(regexp_replace(start_time, '^\s+|\s+$', '', 'g'), 1, 19), 'T', ' ') AS TIMESTAMP) END AS start_time_ts, CASE WHEN regexp_full_match(regexp_replace(end_time, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(substr(regexp_replace(end_time, '^\s+|\s+$', '', 'g'), 1, 19), 'T', ' ') AS TIMESTAMP) END AS end_time_ts
  FROM viewing_events
),
typed_slots AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(broadcast_start, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(substr(regexp_replace(broadcast_start, '^\s+|\s+$', '', 'g'), 1, 19), 'T', ' ') AS TIMESTAMP) END AS broadcast_start_ts, CASE WHEN regexp_full_match(regexp_replace(broadcast_end, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(substr(regexp_replace(broadcast_end, '^\s+|\s+$', '', 'g'), 1, 19), 'T', ' ') AS TIMESTAMP) END AS broadcast_end_ts
  FROM broadcast_schedule
),
flagged AS (
  SELECT e.*, coalesce(e.event_type = 'linear' AND EXISTS (
      SELECT 1 FROM typed_slots s
      WHERE s.tenant = e.tenant AND s.program_id = e.content_id
        AND s.broadcast_start_ts <= e.start_time_ts AND e.start_time_ts < s.broadcast_end_ts), false) AS has_schedule_match
  FROM typed_events e
),
reasoned AS (
  SELECT *, list_filter([
      CASE WHEN end_time_ts IS NULL THEN 'MISSING_END_TIME' END,
      CASE WHEN end_time_ts < start_time_ts THEN 'NEGATIVE_DURATION' END,
      CASE WHEN tenant IS NULL OR tenant NOT IN ('swe', 'fin', 'nor') THEN 'INVALID_TENANT' END,
      CASE WHEN event_type = 'linear' AND NOT has_schedule_match THEN 'NO_SCHEDULE_MATCH' END
    ], lambda x: x IS NOT NULL) AS validation_reasons
  FROM flagged
),
validated AS (
  SELECT event_id, user_id, content_id, tenant, event_type, start_time, end_time, device_type, received_at,
         start_time_ts, end_time_ts, has_schedule_match, validation_reasons,
         CASE WHEN len(validation_reasons) > 0 THEN array_to_string(validation_reasons, ',') END AS validation_reason,
         len(validation_reasons) = 0 AS is_valid
  FROM reasoned
),
staged AS (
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
),
joined AS (
  SELECT v.event_id, v.user_id, v.content_id, v.tenant, v.event_type, v.start_time_ts, v.end_time_ts, v.device_type, v.received_at,
         d.program_sk, d.program_id, d.program_title, d.genre, d.program_duration_minutes, d.valid_from, d.valid_to,
         date_diff('second', v.start_time_ts, v.end_time_ts) AS s
  FROM validated v LEFT JOIN dimension d
    ON d.program_id = v.content_id AND d.valid_from <= CAST(v.start_time_ts AS DATE) AND CAST(v.start_time_ts AS DATE) <= d.valid_to
  WHERE v.is_valid
),
h AS (SELECT *, CASE WHEN s < 0 THEN -((abs(s) * 10 + 3) // 6) ELSE (s * 10 + 3) // 6 END AS minutes_h FROM joined)
SELECT event_id, user_id, content_id, tenant, event_type, start_time_ts, end_time_ts, device_type, received_at, program_sk, program_id,
       program_title, genre, program_duration_minutes, valid_from, valid_to, minutes_h / 100.0 AS viewing_duration_minutes,
       CASE WHEN minutes_h IS NOT NULL AND program_duration_minutes > 0 THEN
         least(CASE WHEN minutes_h < 0 THEN -((abs(minutes_h) * 200 + program_duration_minutes) // (2 * program_duration_minutes))
                    ELSE (minutes_h * 200 + program_duration_minutes) // (2 * program_duration_minutes) END, 10000) / 100.0 END AS completion_rate
FROM h
