-- Title edges with a non-empty target that is not exactly the source.
WITH loaded AS (
  SELECT line_id, rel_file, line_no, src, CASE WHEN dst = '' AND rest IS NULL THEN NULL ELSE dst END AS dst
  FROM relation_lines),
kept AS (SELECT * FROM loaded WHERE dst IS NOT NULL AND dst <> '' AND src <> dst)
SELECT line_id, src, dst FROM kept
