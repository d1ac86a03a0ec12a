-- Per channel: slots, overlapping and severe pairs, total and longest overlap.
WITH typed_slots AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(broadcast_start, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(substr(regexp_replace(broadcast_start, '^\s+|\s+$', '', 'g'), 1, 19), 'T', ' ') AS TIMESTAMP) END AS broadcast_start_ts, CASE WHEN regexp_full_match(regexp_replace(broadcast_end, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(substr(regexp_replace(broadcast_end, '^\s+|\s+$', '', 'g'), 1, 19), 'T', ' ') AS TIMESTAMP) END AS broadcast_end_ts
  FROM broadcast_schedule
),
pairs AS (
  SELECT a.tenant, a.channel_id, a.schedule_id AS schedule_id_1, b.schedule_id AS schedule_id_2,
         greatest(a.broadcast_start_ts, b.broadcast_start_ts) AS overlap_start,
         least(a.broadcast_end_ts, b.broadcast_end_ts) AS overlap_end
  FROM typed_slots a JOIN typed_slots b
    ON a.tenant = b.tenant AND a.channel_id = b.channel_id AND a.schedule_id < b.schedule_id
   AND a.broadcast_start_ts < b.broadcast_end_ts AND b.broadcast_start_ts < a.broadcast_end_ts
),
measured AS (
  SELECT *, date_diff('second', overlap_start, overlap_end) AS s FROM pairs
),
report AS (
  SELECT tenant, channel_id, schedule_id_1, schedule_id_2, overlap_start, overlap_end,
         (CASE WHEN s < 0 THEN -((abs(s) * 10 + 3) // 6) ELSE (s * 10 + 3) // 6 END) / 100.0 AS overlap_minutes
  FROM measured
),
per_channel AS (
  SELECT tenant, channel_id, count(*)::BIGINT AS overlapping_pairs, count(*) FILTER (WHERE overlap_minutes > 10)::BIGINT AS severe_pairs,
         sum(round(overlap_minutes * 100)::BIGINT) / 100.0 AS total_overlap_minutes, max(overlap_minutes) AS max_overlap_minutes
  FROM report GROUP BY tenant, channel_id
),
slots AS (SELECT tenant, channel_id, count(*)::BIGINT AS slots FROM broadcast_schedule GROUP BY tenant, channel_id)
SELECT s.tenant, s.channel_id, s.slots, coalesce(p.overlapping_pairs, 0)::BIGINT AS overlapping_pairs,
       coalesce(p.severe_pairs, 0)::BIGINT AS severe_pairs, coalesce(p.total_overlap_minutes, 0.0)::DOUBLE AS total_overlap_minutes,
       p.max_overlap_minutes
FROM slots s LEFT JOIN per_channel p ON s.tenant IS NOT DISTINCT FROM p.tenant AND s.channel_id IS NOT DISTINCT FROM p.channel_id
