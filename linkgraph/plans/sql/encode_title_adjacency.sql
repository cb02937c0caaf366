-- Current articles' raw links resolved by exact title to the lowest current page id.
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
  WHERE rn = 1),
resolver AS (SELECT title, min(page_id) AS id FROM cur GROUP BY title),
linked AS (SELECT page_id, title, regexp_extract_all(xml, '<target>([^\n\r\x{85}\x{2028}\x{2029}]*?)</target>', 1) AS links FROM cur),
heads AS (SELECT page_id FROM linked WHERE len(links) > 0),
items AS (
  SELECT page_id, title, generate_subscripts(links, 1) AS pos, unnest(links) AS link FROM linked),
encoded AS (
  SELECT i.page_id, list(r.id ORDER BY i.pos) AS dsts
  FROM items i JOIN resolver r ON i.link = r.title
  WHERE i.link <> i.title
  GROUP BY i.page_id)
SELECT h.page_id AS src, coalesce(e.dsts, CAST([] AS BIGINT[])) AS dsts
FROM heads h LEFT JOIN encoded e ON h.page_id = e.page_id
