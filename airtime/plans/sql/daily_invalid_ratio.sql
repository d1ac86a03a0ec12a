-- The invalid-record gate per viewing day.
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
)
SELECT CAST(start_time_ts AS DATE) AS event_date, count(*)::BIGINT AS total_events,
       count(*) FILTER (WHERE NOT is_valid)::BIGINT AS invalid_events,
       count(*) FILTER (WHERE NOT is_valid) / count(*) AS invalid_ratio,
       count(*) FILTER (WHERE NOT is_valid) / count(*) <= 0.05 AS passed
FROM validated GROUP BY 1
