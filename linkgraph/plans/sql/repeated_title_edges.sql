-- Kept title pairs that occur on two or more lines.
WITH loaded AS (
  SELECT line_id, rel_file, line_no, src, CASE WHEN dst = '' AND rest IS NULL THEN NULL ELSE dst END AS dst
  FROM relation_lines),
kept AS (SELECT * FROM loaded WHERE dst IS NOT NULL AND dst <> '' AND src <> dst)
SELECT src, dst, count(*) AS occurrences FROM kept GROUP BY src, dst HAVING count(*) >= 2
