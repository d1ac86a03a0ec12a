-- Minutes on air (overlaps once), scheduled and double-booked per channel and day.
WITH typed_slots AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(broadcast_start, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(substr(regexp_replace(broadcast_start, '^\s+|\s+$', '', 'g'), 1, 19), 'T', ' ') AS TIMESTAMP) END AS broadcast_start_ts, CASE WHEN regexp_full_match(regexp_replace(broadcast_end, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(substr(regexp_replace(broadcast_end, '^\s+|\s+$', '', 'g'), 1, 19), 'T', ' ') AS TIMESTAMP) END AS broadcast_end_ts
  FROM broadcast_schedule
),
slots AS (
  SELECT schedule_id, tenant, channel_id, broadcast_start_ts AS s, broadcast_end_ts AS e,
         CAST(broadcast_end_ts AS DATE) = DATE '9999-12-31' AS is_open FROM typed_slots
  WHERE broadcast_start_ts IS NOT NULL AND broadcast_end_ts IS NOT NULL AND broadcast_start_ts < broadcast_end_ts
),
-- Open-ended slots run to the end of the last day that the schedule knows.
known AS (SELECT CAST(CAST(max(CASE WHEN is_open THEN s ELSE e - INTERVAL 1 SECOND END) AS DATE) + 1 AS TIMESTAMP) AS known_end FROM slots),
proper AS (
  SELECT schedule_id, tenant, channel_id, s, CASE WHEN is_open THEN known_end ELSE e END AS e FROM slots, known
),
swept AS (
  SELECT *, max(e) OVER (PARTITION BY tenant, channel_id ORDER BY s, e, schedule_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM proper
),
numbered AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end THEN 1 ELSE 0 END)
            OVER (PARTITION BY tenant, channel_id ORDER BY s, e, schedule_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain
  FROM swept
),
merged AS (SELECT tenant, channel_id, min(s) AS s, max(e) AS e FROM numbered GROUP BY tenant, channel_id, chain),
merged_days AS (
  SELECT tenant, channel_id, CAST(d AS DATE) AS air_date,
         date_diff('second', greatest(s, CAST(d AS TIMESTAMP)), least(e, CAST(d AS TIMESTAMP) + INTERVAL 1 DAY)) AS secs
  FROM merged, unnest(generate_series(CAST(CAST(s AS DATE) AS TIMESTAMP), CAST(CAST(e AS DATE) AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
),
slot_days AS (
  SELECT tenant, channel_id, CAST(d AS DATE) AS air_date,
         date_diff('second', greatest(s, CAST(d AS TIMESTAMP)), least(e, CAST(d AS TIMESTAMP) + INTERVAL 1 DAY)) AS secs
  FROM proper, unnest(generate_series(CAST(CAST(s AS DATE) AS TIMESTAMP), CAST(CAST(e AS DATE) AS TIMESTAMP), INTERVAL 1 DAY)) AS t(d)
),
on_air AS (SELECT tenant, channel_id, air_date, sum(secs) AS on_s FROM merged_days WHERE secs > 0 GROUP BY ALL),
booked AS (SELECT tenant, channel_id, air_date, count(*)::BIGINT AS slots, sum(secs) AS booked_s FROM slot_days WHERE secs > 0 GROUP BY ALL)
SELECT o.tenant, o.channel_id, o.air_date, b.slots,
       (CASE WHEN o.on_s < 0 THEN -((abs(o.on_s) * 10 + 3) // 6) ELSE (o.on_s * 10 + 3) // 6 END) / 100.0 AS on_air_minutes,
       (CASE WHEN b.booked_s < 0 THEN -((abs(b.booked_s) * 10 + 3) // 6) ELSE (b.booked_s * 10 + 3) // 6 END) / 100.0 AS scheduled_minutes,
       (CASE WHEN (b.booked_s - o.on_s) < 0 THEN -((abs((b.booked_s - o.on_s)) * 10 + 3) // 6) ELSE ((b.booked_s - o.on_s) * 10 + 3) // 6 END) / 100.0 AS double_booked_minutes
FROM on_air o JOIN booked b ON o.tenant IS NOT DISTINCT FROM b.tenant AND o.channel_id IS NOT DISTINCT FROM b.channel_id AND o.air_date = b.air_date
