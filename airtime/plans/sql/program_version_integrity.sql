-- Programs whose supplied versions overlap, leave gaps, lack one open version or have unreadable bounds.
WITH versions AS (
  SELECT row_number() OVER () AS rid, program_id, CASE WHEN regexp_full_match(valid_from, '\d{4}-\d{2}-\d{2}') THEN try_cast(valid_from AS DATE) END AS valid_from, CASE WHEN regexp_full_match(valid_to, '\d{4}-\d{2}-\d{2}') THEN try_cast(valid_to AS DATE) END AS valid_to FROM program_metadata
),
good AS (SELECT * FROM versions WHERE valid_from IS NOT NULL AND valid_to IS NOT NULL AND valid_to >= valid_from),
per_program AS (
  SELECT program_id, count(*)::BIGINT AS versions,
         count(*) FILTER (WHERE valid_from IS NULL OR valid_to IS NULL OR valid_to < valid_from)::BIGINT AS bad_bounds,
         count(*) FILTER (WHERE valid_to = DATE '9999-12-31')::BIGINT AS open_versions
  FROM versions GROUP BY program_id
),
overlap_counts AS (
  SELECT a.program_id, count(*)::BIGINT AS overlapping_pairs FROM good a JOIN good b
    ON a.program_id = b.program_id AND a.rid < b.rid AND a.valid_from <= b.valid_to AND b.valid_from <= a.valid_to
  GROUP BY a.program_id
),
swept AS (
  SELECT program_id, valid_from,
         max(valid_to) OVER (PARTITION BY program_id ORDER BY valid_from, valid_to ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
  FROM good
),
gaps AS (SELECT program_id, count(*) FILTER (WHERE valid_from > prev_end + 1)::BIGINT AS gaps FROM swept GROUP BY program_id)
SELECT p.program_id, p.versions, p.bad_bounds, coalesce(o.overlapping_pairs, 0)::BIGINT AS overlapping_pairs,
       coalesce(g.gaps, 0)::BIGINT AS gaps, p.open_versions
FROM per_program p LEFT JOIN overlap_counts o USING (program_id) LEFT JOIN gaps g USING (program_id)
WHERE p.bad_bounds > 0 OR coalesce(o.overlapping_pairs, 0) > 0 OR coalesce(g.gaps, 0) > 0 OR p.open_versions <> 1
