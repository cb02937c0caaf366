-- Line counts per validation outcome of the adjacency and rank readers.
WITH adj_parsed AS (
  SELECT line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM adjacency_lines),
adj AS (
  SELECT 'adjacency_lines' AS source, CASE
      WHEN line = '' THEN 'empty'
      WHEN len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
       AND len(list_filter(f[3:], lambda x: NOT (regexp_full_match(x, '[+-]?[0-9]+')
                                            AND TRY_CAST(x AS BIGINT) IS NOT NULL))) = 0 THEN 'loaded'
      ELSE 'malformed' END AS outcome
  FROM adj_parsed),
rank_parsed AS (
  SELECT line, string_split(regexp_replace(regexp_replace(line, '^\(+|\)+$', '', 'g'), ',+$', ''), ',') AS f
  FROM rank_lines),
rnk AS (
  SELECT 'rank_lines' AS source, CASE
      WHEN line = '' THEN 'empty'
      WHEN len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
       AND regexp_full_match(f[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'loaded'
      ELSE 'malformed' END AS outcome
  FROM rank_parsed),
grid AS (
  SELECT s.source, o.outcome
  FROM (VALUES ('adjacency_lines'), ('rank_lines')) s(source), (VALUES ('empty'), ('malformed'), ('loaded')) o(outcome)),
counted AS (SELECT source, outcome, count(*) AS lines FROM (SELECT * FROM adj UNION ALL SELECT * FROM rnk) GROUP BY ALL)
SELECT g.source, g.outcome, coalesce(c.lines, 0) AS lines
FROM grid g LEFT JOIN counted c ON g.source = c.source AND g.outcome = c.outcome
