-- Malformed dump lines with the first reason that applies.
WITH parsed AS (
  SELECT line_id, dump_file, line_no, line,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM article_dump),
k AS (
  SELECT *, CASE WHEN line = '' THEN 'empty'
                 WHEN len(f) < 4 THEN 'too_few_fields'
                 WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'bad_page_id'
            END AS reason
  FROM parsed)
SELECT line_id, dump_file, line_no, line, reason FROM k WHERE reason IS NOT NULL
