-- Kept targets per source title in (rel_file, line_no) order.
WITH loaded AS (
  SELECT line_id, rel_file, line_no, src, CASE WHEN dst = '' AND rest IS NULL THEN NULL ELSE dst END AS dst
  FROM relation_lines),
kept AS (SELECT * FROM loaded WHERE dst IS NOT NULL AND dst <> '' AND src <> dst)
SELECT src, list(dst ORDER BY rel_file, line_no) AS dsts, CAST(count(*) AS INTEGER) AS links FROM kept GROUP BY src
