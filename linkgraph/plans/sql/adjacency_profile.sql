-- One-row profile of the numeric adjacency.
WITH parsed AS (
  SELECT line_id, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM adjacency_lines),
classified AS (
  SELECT *, CASE
      WHEN line = '' THEN 'empty'
      WHEN len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
       AND len(list_filter(f[3:], lambda x: NOT (regexp_full_match(x, '[+-]?[0-9]+')
                                            AND TRY_CAST(x AS BIGINT) IS NOT NULL))) = 0 THEN 'loaded'
      ELSE 'malformed' END AS outcome
  FROM parsed),
adj AS (
  SELECT line_id, CAST(f[1] AS BIGINT) AS src, list_transform(f[3:], lambda x: CAST(x AS BIGINT)) AS dsts
  FROM classified WHERE outcome = 'loaded'),
occ AS (SELECT src, unnest(dsts) AS dst FROM adj)
SELECT (SELECT count(*) FROM adj) AS pages,
       (SELECT count(*) FROM occ) AS links,
       (SELECT count(*) FROM occ WHERE src = dst) AS self_loops,
       (SELECT count(*) FROM occ) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM occ)) AS repeats,
       (SELECT count(*) FROM adj WHERE len(dsts) = 0) AS dangling,
       (SELECT count(DISTINCT dst) FROM occ WHERE dst NOT IN (SELECT src FROM adj)) AS unlisted,
       (SELECT count(*) FROM classified WHERE outcome = 'empty') AS empty_lines,
       (SELECT count(*) FROM classified WHERE outcome = 'malformed') AS malformed
