-- The current-articles table: each page keeps its last well-formed line.
WITH parsed AS (
  SELECT line_id, dump_file, line_no, fetched_at, line,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM article_dump),
good AS (
  SELECT line_id, dump_file, line_no, fetched_at, CAST(f[1] AS BIGINT) AS page_id, f[2] AS title, f[4] AS xml
  FROM parsed
  WHERE line <> '' AND len(f) >= 4 AND regexp_full_match(f[1], '[+-]?[0-9]+')
    AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY dump_file DESC, line_no DESC) AS rn FROM good)
  WHERE rn = 1)
SELECT page_id, line_id, title, xml, fetched_at FROM cur
