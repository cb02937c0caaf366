-- Dump lines counted by their first defect.
WITH parsed AS (
  SELECT line_id, dump_file, line_no, line,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM article_dump),
k AS (
  SELECT *, TRY_CAST(f[1] AS BIGINT) AS page_id,
         CASE WHEN line = '' THEN 'empty'
              WHEN len(f) < 4 THEN 'too_few_fields'
              WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'bad_page_id'
         END AS reason
  FROM parsed),
good AS (
  SELECT *, row_number() OVER (PARTITION BY line ORDER BY dump_file, line_no) AS copy_no,
            row_number() OVER (PARTITION BY page_id ORDER BY dump_file, line_no) AS page_no
  FROM k WHERE reason IS NULL),
kinds AS (
  SELECT reason AS kind FROM k WHERE reason IS NOT NULL
  UNION ALL
  SELECT CASE WHEN copy_no > 1 THEN 'repeated_line' WHEN page_no > 1 THEN 'repeated_page_id' ELSE 'clean' END FROM good),
all_kinds AS (
  SELECT * FROM (VALUES ('empty'), ('too_few_fields'), ('bad_page_id'), ('repeated_line'),
                        ('repeated_page_id'), ('clean')) t(kind))
SELECT a.kind, count(k.kind) AS lines FROM all_kinds a LEFT JOIN kinds k ON a.kind = k.kind GROUP BY a.kind
