"""DuckDB statements of the converging ranking, unrolled over every permitted round.

The ranking stops at a data-dependent round, so the statement computes all
rounds up to the round limit as materialized steps, counts the moving pages of
each and keeps the first round whose count is under 1% of N.  ``adjacency``
must be a relation ``adj(src, dsts)``.
"""

from __future__ import annotations

MAX_ROUNDS = 100
DAMPING = 0.85
TOLERANCE = 0.001
FRACTION = 0.01

# Parsing of adjacency_lines into adj(line_id, src, dsts), as the reader does it.
ADJACENCY_LINES_CTE = """parsed AS (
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
  FROM classified WHERE outcome = 'loaded')"""


# Current titles: the last well-formed dump line of every page.
CURRENT_TITLES_CTE = """dump_parsed AS (
  SELECT dump_file, line_no, line, string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS f FROM article_dump),
dump_good AS (
  SELECT dump_file, line_no, CAST(f[1] AS BIGINT) AS page_id, f[2] AS title FROM dump_parsed
  WHERE line <> '' AND len(f) >= 4 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL),
cur AS (
  SELECT page_id, title FROM (
    SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY dump_file DESC, line_no DESC) AS rn FROM dump_good)
  WHERE rn = 1)"""

# The last well-formed rank line of every id.
PRIOR_RANKS_CTE = """rank_parsed AS (
  SELECT rank_file, line_no, line,
         string_split(regexp_replace(regexp_replace(line, '^\\(+|\\)+$', '', 'g'), ',+$', ''), ',') AS f
  FROM rank_lines),
rank_good AS (
  SELECT rank_file, line_no, CAST(f[1] AS BIGINT) AS id, CAST(f[2] AS DOUBLE) AS rank FROM rank_parsed
  WHERE line <> '' AND len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[2], '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')),
prior AS (
  SELECT id, rank FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY rank_file DESC, line_no DESC) AS k FROM rank_good)
  WHERE k = 1)"""


def rounds_cte(max_rounds: int = MAX_ROUNDS) -> str:
    """CTEs r0..rK (ranks), m1..mK (lost mass) and c1..cK (moving pages) over adj."""
    base = repr(1.0 - DAMPING)
    parts = [
        "occ AS (SELECT src, unnest(dsts) AS dst, len(dsts) AS deg FROM adj)",
        "k AS (SELECT src AS id FROM adj UNION SELECT dst FROM occ)",
        "n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM adj)",
        "r0 AS MATERIALIZED (SELECT k.id, CASE WHEN a.src IS NOT NULL THEN 1.0 END AS rank "
        "FROM k LEFT JOIN adj a ON k.id = a.src)",
    ]
    for i in range(1, max_rounds + 1):
        j = i - 1
        parts.append(
            f"p{i} AS MATERIALIZED (SELECT k.id, coalesce(s.s, 0.0) AS p FROM k LEFT JOIN "
            f"(SELECT o.dst, sum(r.rank / o.deg) AS s FROM occ o JOIN r{j} r ON o.src = r.id GROUP BY o.dst) s "
            f"ON k.id = s.dst)")
        parts.append(f"m{i} AS MATERIALIZED (SELECT (SELECT n FROM n) - sum(p) AS m FROM p{i})")
        parts.append(
            f"r{i} AS MATERIALIZED (SELECT p{i}.id, {base} + {DAMPING!r} * ((SELECT m FROM m{i}) / (SELECT n FROM n) "
            f"+ p{i}.p) AS rank FROM p{i})")
        parts.append(
            f"c{i} AS MATERIALIZED (SELECT count(*) AS c FROM r{i} JOIN r{j} ON r{i}.id = r{j}.id "
            f"WHERE r{j}.rank IS NOT NULL AND abs(r{i}.rank - r{j}.rank) > {TOLERANCE!r})")
    trace = " UNION ALL ".join(
        f"SELECT {i} AS round, (SELECT m FROM m{i}) AS m, (SELECT c FROM c{i}) AS c" for i in range(1, max_rounds + 1))
    parts.append(f"trace AS MATERIALIZED ({trace})")
    parts.append(f"stop AS (SELECT min(round) AS round FROM trace WHERE c < {FRACTION!r} * (SELECT n FROM n))")
    ranks = " UNION ALL ".join(
        f"SELECT id, rank FROM r{i} WHERE (SELECT round FROM stop) = {i}" for i in range(1, max_rounds + 1))
    parts.append(f"final AS ({ranks})")
    return ",\n".join(parts)


def _statement(head: str, tail: str) -> str:
    return f"WITH {head},\n{rounds_cte()}\n{tail}\n"


RANK_ADJACENCY_CONVERGED_SQL = _statement(ADJACENCY_LINES_CTE, "SELECT id, rank FROM final")

CONVERGENCE_TRACE_SQL = _statement(
    ADJACENCY_LINES_CTE,
    "SELECT CAST(round - 1 AS INTEGER) AS iteration, CAST((SELECT n FROM n) AS BIGINT) AS pages, "
    "m AS dangling_mass, c AS non_converged FROM trace WHERE round <= (SELECT round FROM stop)")

CONVERGED_RANK_TOTALS_SQL = _statement(
    ADJACENCY_LINES_CTE,
    "SELECT CAST((SELECT n FROM n) AS BIGINT) AS pages, (SELECT count(*) FROM final) AS ranked, "
    "(SELECT sum(rank) FROM final) AS rank_sum, "
    "(SELECT m FROM trace WHERE round = (SELECT round FROM stop)) AS lost_mass, "
    "(SELECT n FROM n) + ((SELECT count(*) FROM final) - (SELECT n FROM n)) * "
    "(0.15 + 0.85 * (SELECT m FROM trace WHERE round = (SELECT round FROM stop)) / (SELECT n FROM n)) "
    "AS expected_sum")

TOP_CONVERGED_PAGES_SQL = _statement(
    ADJACENCY_LINES_CTE + ",\n" + CURRENT_TITLES_CTE,
    "SELECT f.id, f.rank, c.title FROM final f LEFT JOIN cur c ON f.id = c.page_id "
    "ORDER BY round(f.rank, 9) DESC, c.title DESC NULLS LAST, f.id DESC LIMIT 100")

PRIOR_RANK_DRIFT_SQL = _statement(
    ADJACENCY_LINES_CTE + ",\n" + PRIOR_RANKS_CTE,
    "SELECT p.id, p.rank AS prior_rank, f.rank AS new_rank, f.rank - p.rank AS change "
    "FROM prior p JOIN final f ON p.id = f.id")

STATEMENTS = {
    "rank_adjacency_converged": RANK_ADJACENCY_CONVERGED_SQL,
    "resume_converged_ranking": RANK_ADJACENCY_CONVERGED_SQL,
    "convergence_trace": CONVERGENCE_TRACE_SQL,
    "converged_rank_totals": CONVERGED_RANK_TOTALS_SQL,
    "top_converged_pages": TOP_CONVERGED_PAGES_SQL,
    "prior_rank_drift": PRIOR_RANK_DRIFT_SQL,
}
