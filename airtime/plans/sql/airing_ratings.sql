-- Average audience, viewers and share of each airing, by comparing it with every session of its tenant.
WITH sessions AS (
  SELECT * FROM {{current_validated_events}} WHERE is_valid AND event_type = 'linear' AND start_time_ts < end_time_ts
),
airings AS (SELECT * FROM {{typed_broadcast_schedule}} WHERE broadcast_start_ts < broadcast_end_ts),
watched AS (
  SELECT a.schedule_id, s.content_id IS NOT DISTINCT FROM a.program_id AND a.program_id IS NOT NULL AS own, s.user_id,
         date_diff('second', greatest(s.start_time_ts, a.broadcast_start_ts), least(s.end_time_ts, a.broadcast_end_ts)) AS seconds
  FROM airings a JOIN sessions s ON s.tenant = a.tenant AND s.start_time_ts < a.broadcast_end_ts AND a.broadcast_start_ts < s.end_time_ts
),
sums AS (
  SELECT schedule_id, coalesce(sum(seconds) FILTER (own), 0) AS own_seconds, sum(seconds) AS all_seconds, count(DISTINCT user_id) FILTER (own) AS viewers
  FROM watched GROUP BY ALL
)
SELECT schedule_id, tenant, channel_id, program_id,
       CAST(coalesce(own_seconds, 0) AS DOUBLE) / date_diff('second', broadcast_start_ts, broadcast_end_ts) AS average_audience,
       coalesce(viewers, 0) AS viewers, CAST(own_seconds AS DOUBLE) / all_seconds AS share
FROM airings LEFT JOIN sums USING (schedule_id)
