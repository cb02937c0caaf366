-- Cleaned title pairs whose counts differ between the edge list and the dump's raw links.
WITH parsed AS (
  SELECT line_id, dump_file, line_no, fetched_at, line,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM article_dump),
good AS (
  SELECT line_id, dump_file, line_no, fetched_at, CAST(f[1] AS BIGINT) AS page_id, f[2] AS title, f[4] AS xml
  FROM parsed
  WHERE line <> '' AND len(f) >= 4 AND regexp_full_match(f[1], '[+-]?[0-9]+')
    AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL),
dump_edges AS (
  SELECT title AS src, unnest(regexp_extract_all(xml, '<target>([^\n\r\x{85}\x{2028}\x{2029}]*?)</target>', 1)) AS dst
  FROM good),
dumped AS (SELECT src, dst, count(*) AS n FROM dump_edges WHERE dst <> '' AND src <> dst GROUP BY src, dst),
loaded AS (
  SELECT src, CASE WHEN dst = '' AND rest IS NULL THEN NULL ELSE dst END AS dst FROM relation_lines),
listed AS (
  SELECT src, dst, count(*) AS n FROM loaded WHERE dst IS NOT NULL AND dst <> '' AND src <> dst GROUP BY src, dst)
SELECT coalesce(l.src, d.src) AS src, coalesce(l.dst, d.dst) AS dst,
       coalesce(l.n, 0) AS in_edge_list, coalesce(d.n, 0) AS in_dump
FROM listed l FULL OUTER JOIN dumped d ON l.src = d.src AND l.dst = d.dst
WHERE coalesce(l.n, 0) <> coalesce(d.n, 0)
