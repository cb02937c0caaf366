-- Well-formed rank lines, plain or parenthesised.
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
  FROM rank_classified WHERE outcome = 'loaded')
SELECT line_id, rank_file, line_no, id, rank FROM ranks
