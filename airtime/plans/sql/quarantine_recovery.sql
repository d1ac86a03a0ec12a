-- Sessions with an invalid delivery, and whether their latest one is valid.
SELECT q.event_id, count(*) AS quarantined_rows, min(q.received_at) AS first_received_at, c.is_valid AS recovered, c.validation_reason AS open_reason
FROM {{validated_events}} q JOIN {{current_validated_events}} c ON q.event_id = c.event_id
WHERE NOT q.is_valid GROUP BY q.event_id, c.is_valid, c.validation_reason
