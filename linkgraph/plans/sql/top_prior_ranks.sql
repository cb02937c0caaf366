-- The 100 highest ranks of the last line per id, with current titles.
WITH rank_parsed AS (
  SELECT line_id, rank_file, line_no, line,
         string_split(regexp_replace(regexp_replace(line, '^\(+|\)+$', '', 'g'), ',+$', ''), ',') AS f
  FROM rank_lines),
rank_classified AS (
  SELECT *, CASE
      WHEN line = '' THEN 'empty'
      WHEN len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
       AND regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'loaded'
      ELSE 'malformed' END AS outcome
  FROM rank_parsed),
ranks AS (
  SELECT line_id, rank_file, line_no, CAST(f[1] AS BIGINT) AS id, CAST(f[2] AS DOUBLE) AS rank
  FROM rank_classified WHERE outcome = 'loaded'),
parsed AS (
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
  WHERE rn = 1),
latest AS (
  SELECT id, rank FROM (
    SELECT id, rank, row_number() OVER (PARTITION BY id ORDER BY rank_file DESC, line_no DESC) AS k FROM ranks)
  WHERE k = 1)
SELECT l.id, l.rank, c.title FROM latest l LEFT JOIN cur c ON l.id = c.page_id
ORDER BY l.rank DESC, c.title DESC NULLS LAST, l.id DESC
LIMIT 100
