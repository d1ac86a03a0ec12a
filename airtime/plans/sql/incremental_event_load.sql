-- Rows that each daily run at 03:00 adds to each event day, and the day's rows after it.
WITH gains AS (
  SELECT CAST(received_at - INTERVAL 3 HOUR - INTERVAL 1 MICROSECOND AS DATE) + 1 AS run_date, CAST(start_time_ts AS DATE) AS event_date, count(*) AS new_rows
  FROM {{enriched_valid_events}} GROUP BY ALL
)
SELECT CAST(run_date AS DATE) AS run_date, event_date, new_rows,
       CAST(sum(new_rows) OVER (PARTITION BY event_date ORDER BY run_date) AS BIGINT) AS partition_rows
FROM gains
