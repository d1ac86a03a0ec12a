-- For each program the ten others whose audiences are most alike.
WITH watched AS (
  SELECT DISTINCT user_id, content_id FROM {{validated_events}} WHERE is_valid AND user_id IS NOT NULL AND content_id IS NOT NULL
),
audience AS (SELECT content_id, count(*) AS viewers FROM watched GROUP BY ALL),
shared AS (
  SELECT a.content_id, b.content_id AS related_content_id, count(*) AS shared_viewers
  FROM watched a JOIN watched b ON a.user_id = b.user_id AND a.content_id <> b.content_id GROUP BY ALL
),
alike AS (
  SELECT s.*, CAST(shared_viewers AS DOUBLE) / (a.viewers + b.viewers - shared_viewers) AS similarity
  FROM shared s JOIN audience a ON s.content_id = a.content_id JOIN audience b ON s.related_content_id = b.content_id
)
SELECT content_id, CAST(row_number() OVER w AS INTEGER) AS rank, related_content_id, shared_viewers, similarity
FROM alike WINDOW w AS (PARTITION BY content_id ORDER BY similarity DESC, related_content_id) QUALIFY rank <= 10
