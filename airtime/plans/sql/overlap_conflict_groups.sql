-- Chains of colliding slots per channel (a whole-channel sweep).
WITH typed_slots AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(broadcast_start, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(substr(regexp_replace(broadcast_start, '^\s+|\s+$', '', 'g'), 1, 19), 'T', ' ') AS TIMESTAMP) END AS broadcast_start_ts, CASE WHEN regexp_full_match(regexp_replace(broadcast_end, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(substr(regexp_replace(broadcast_end, '^\s+|\s+$', '', 'g'), 1, 19), 'T', ' ') AS TIMESTAMP) END AS broadcast_end_ts
  FROM broadcast_schedule
),
proper AS (
  SELECT schedule_id, tenant, channel_id, broadcast_start_ts AS s, broadcast_end_ts AS e FROM typed_slots
  WHERE broadcast_start_ts IS NOT NULL AND broadcast_end_ts IS NOT NULL AND broadcast_start_ts < broadcast_end_ts
),
swept AS (
  SELECT *, max(e) OVER (PARTITION BY tenant, channel_id ORDER BY s, e, schedule_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM proper
),
numbered AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR s >= prev_end THEN 1 ELSE 0 END)
            OVER (PARTITION BY tenant, channel_id ORDER BY s, e, schedule_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain
  FROM swept
),
grouped AS (
  SELECT *, min(schedule_id) OVER g AS group_id, count(*) OVER g AS group_size, min(s) OVER g AS group_start, max(e) OVER g AS group_end
  FROM numbered WINDOW g AS (PARTITION BY tenant, channel_id, chain)
)
SELECT schedule_id, tenant, channel_id, group_id, group_size::BIGINT AS group_size, group_start, group_end FROM grouped WHERE group_size >= 2
