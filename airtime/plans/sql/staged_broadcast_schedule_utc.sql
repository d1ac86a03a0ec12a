-- Broadcast slots with times read in Europe/Vilnius and given in UTC (earlier instant in the repeated hour).
WITH typed_events AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(start_time, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(substr(regexp_replace(start_time, '^\s+|\s+$', '', 'g'), 1, 19), 'T', ' ') AS TIMESTAMP) END AS start_time_ts, CASE WHEN regexp_full_match(regexp_replace(end_time, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(substr(regexp_replace(end_time, '^\s+|\s+$', '', 'g'), 1, 19), 'T', ' ') AS TIMESTAMP) END AS end_time_ts
  FROM viewing_events
),
typed_slots AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(broadcast_start, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(substr(regexp_replace(broadcast_start, '^\s+|\s+$', '', 'g'), 1, 19), 'T', ' ') AS TIMESTAMP) END AS broadcast_start_ts, CASE WHEN regexp_full_match(regexp_replace(broadcast_end, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(substr(regexp_replace(broadcast_end, '^\s+|\s+$', '', 'g'), 1, 19), 'T', ' ') AS TIMESTAMP) END AS broadcast_end_ts
  FROM broadcast_schedule
)
SELECT schedule_id, tenant, channel_id, program_id,
       CASE WHEN timezone('Europe/Vilnius', timezone('UTC', timezone('UTC', timezone('Europe/Vilnius', broadcast_start_ts)) - INTERVAL 1 HOUR)) = broadcast_start_ts THEN timezone('UTC', timezone('Europe/Vilnius', broadcast_start_ts)) - INTERVAL 1 HOUR ELSE timezone('UTC', timezone('Europe/Vilnius', broadcast_start_ts)) END AS broadcast_start_utc,
       CASE WHEN timezone('Europe/Vilnius', timezone('UTC', timezone('UTC', timezone('Europe/Vilnius', broadcast_end_ts)) - INTERVAL 1 HOUR)) = broadcast_end_ts THEN timezone('UTC', timezone('Europe/Vilnius', broadcast_end_ts)) - INTERVAL 1 HOUR ELSE timezone('UTC', timezone('Europe/Vilnius', broadcast_end_ts)) END AS broadcast_end_utc
FROM typed_slots
