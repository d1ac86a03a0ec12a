-- Not-null tests on the three raw id columns.
SELECT 'viewing_events' AS table_name, 'event_id' AS column_name, count(*) FILTER (WHERE event_id IS NULL)::BIGINT AS null_rows, count(*) FILTER (WHERE event_id IS NULL) = 0 AS passed FROM viewing_events
UNION ALL SELECT 'program_snapshots', 'program_id', count(*) FILTER (WHERE program_id IS NULL)::BIGINT, count(*) FILTER (WHERE program_id IS NULL) = 0 FROM program_snapshots
UNION ALL SELECT 'broadcast_schedule', 'schedule_id', count(*) FILTER (WHERE schedule_id IS NULL)::BIGINT, count(*) FILTER (WHERE schedule_id IS NULL) = 0 FROM broadcast_schedule
