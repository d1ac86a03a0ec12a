-- Merged on-air ranges per tenant and program (a whole-key sweep).
WITH typed_slots AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(broadcast_start, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(substr(regexp_replace(broadcast_start, '^\s+|\s+$', '', 'g'), 1, 19), 'T', ' ') AS TIMESTAMP) END AS broadcast_start_ts, CASE WHEN regexp_full_match(regexp_replace(broadcast_end, '^\s+|\s+$', '', 'g'), '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?') THEN try_cast(replace(substr(regexp_replace(broadcast_end, '^\s+|\s+$', '', 'g'), 1, 19), 'T', ' ') AS TIMESTAMP) END AS broadcast_end_ts
  FROM broadcast_schedule
),
proper AS (
  SELECT schedule_id, tenant, program_id, broadcast_start_ts AS s, broadcast_end_ts AS e FROM typed_slots
  WHERE broadcast_start_ts IS NOT NULL AND broadcast_end_ts IS NOT NULL AND broadcast_start_ts < broadcast_end_ts
    AND tenant IS NOT NULL AND program_id IS NOT NULL
),
swept AS (
  SELECT *, max(e) OVER (PARTITION BY tenant, program_id ORDER BY s, e, schedule_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM proper
),
numbered AS (
  SELECT *, sum(CASE WHEN prev_end IS NULL OR s >= prev_end THEN 1 ELSE 0 END)
            OVER (PARTITION BY tenant, program_id ORDER BY s, e, schedule_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain
  FROM swept
)
SELECT tenant, program_id, min(s) AS cover_start, max(e) AS cover_end FROM numbered GROUP BY tenant, program_id, chain
