-- Sessions delivered more than once.
SELECT event_id, count(*)::BIGINT AS copies,
       count(DISTINCT (user_id, content_id, tenant, event_type, start_time, end_time, device_type))::BIGINT AS distinct_payloads,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(DISTINCT (user_id, content_id, tenant, event_type, start_time, end_time, device_type)) > 1 AS conflicting
FROM viewing_events GROUP BY event_id HAVING count(*) >= 2
