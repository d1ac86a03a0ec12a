-- The latest delivery of each session, judged.
SELECT * FROM {{validated_events}}
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC, user_id DESC NULLS LAST, content_id DESC NULLS LAST,
  tenant DESC NULLS LAST, event_type DESC NULLS LAST, start_time DESC NULLS LAST, end_time DESC NULLS LAST, device_type DESC NULLS LAST) = 1
