-- The most sessions running at one moment per tenant and day, counted at every start and at midnight.
WITH current AS (
  SELECT v.* FROM {{validated_events}} v JOIN {{event_redelivery_merge}} m
    ON v.event_id = m.event_id AND v.received_at = m.received_at AND v.user_id IS NOT DISTINCT FROM m.user_id AND v.content_id IS NOT DISTINCT FROM m.content_id
    AND v.tenant IS NOT DISTINCT FROM m.tenant AND v.event_type IS NOT DISTINCT FROM m.event_type AND v.start_time IS NOT DISTINCT FROM m.start_time
    AND v.end_time IS NOT DISTINCT FROM m.end_time AND v.device_type IS NOT DISTINCT FROM m.device_type
),
sessions AS (
  SELECT DISTINCT event_id, tenant, start_time_ts, end_time_ts FROM current WHERE is_valid AND start_time_ts < end_time_ts
),
moments AS (
  SELECT DISTINCT tenant, start_time_ts AS moment FROM sessions
  UNION SELECT DISTINCT tenant, date_trunc('day', start_time_ts) FROM sessions
),
starts AS (SELECT tenant, start_time_ts AS t, count(*) AS n FROM sessions GROUP BY ALL),
ends AS (SELECT tenant, end_time_ts AS t, count(*) AS n FROM sessions GROUP BY ALL),
started AS (SELECT tenant, t, sum(n) OVER (PARTITION BY tenant ORDER BY t) AS n FROM starts),
ended AS (SELECT tenant, t, sum(n) OVER (PARTITION BY tenant ORDER BY t) AS n FROM ends),
running AS (
  SELECT m.tenant, m.moment, coalesce(s.n, 0) - coalesce(e.n, 0) AS n
  FROM moments m ASOF LEFT JOIN started s ON m.tenant = s.tenant AND m.moment >= s.t
  ASOF LEFT JOIN ended e ON m.tenant = e.tenant AND m.moment >= e.t
)
SELECT tenant, CAST(moment AS DATE) AS event_date, CAST(max(n) AS BIGINT) AS peak_sessions, arg_min(moment, (-n, moment)) AS peak_at
FROM running GROUP BY ALL
