-- Raw link texts per well-formed line: exact <target>...</target>, shortest match, no line terminators.
WITH parsed AS (
  SELECT line_id, dump_file, line_no, fetched_at, line,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM article_dump),
good AS (
  SELECT line_id, dump_file, line_no, fetched_at, CAST(f[1] AS BIGINT) AS page_id, f[2] AS title, f[4] AS xml
  FROM parsed
  WHERE line <> '' AND len(f) >= 4 AND regexp_full_match(f[1], '[+-]?[0-9]+')
    AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL)
SELECT line_id, page_id, title, regexp_extract_all(xml, '<target>([^\n\r\x{85}\x{2028}\x{2029}]*?)</target>', 1) AS links FROM good
