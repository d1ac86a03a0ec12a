-- Catch-up and start-over viewing by whole days since the latest airing of the program on its platform.
WITH sessions AS (
  SELECT * FROM {{validated_events}} WHERE is_valid AND event_type IN ('catchup', 'startover') AND start_time_ts IS NOT NULL
),
airings AS (
  SELECT DISTINCT tenant, program_id, broadcast_start_ts AS aired FROM {{typed_broadcast_schedule}} WHERE broadcast_start_ts < broadcast_end_ts
),
placed AS (
  SELECT s.*, a.aired FROM sessions s ASOF LEFT JOIN airings a ON s.tenant = a.tenant AND s.content_id = a.program_id AND s.start_time_ts >= a.aired
)
SELECT tenant, content_id, CAST(floor(epoch(start_time_ts - aired) / 86400) AS INTEGER) AS days_after, count(*) AS sessions, count(DISTINCT user_id) AS viewers,
       CAST(sum(CAST(floor((CAST(epoch(end_time_ts - start_time_ts) AS BIGINT) * 10 + 3) / 6.0) AS BIGINT)) / 100.0 AS DOUBLE) AS total_viewing_minutes
FROM placed GROUP BY ALL
