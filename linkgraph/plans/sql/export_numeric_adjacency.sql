-- Adjacency rows as src,1,d1,d2, text lines.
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
SELECT line_id,
       CAST(src AS VARCHAR) || ',1,' ||
       CASE WHEN len(dsts) = 0 THEN ''
            ELSE array_to_string(list_transform(dsts, lambda x: CAST(x AS VARCHAR)), ',') || ',' END AS line
FROM adj
