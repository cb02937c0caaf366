-- Relation lines counted by what the cleaner does with them.
WITH outcome AS (
  SELECT CASE WHEN dst IS NULL THEN 'missing_target' WHEN dst = '' THEN 'empty_target'
              WHEN src = dst THEN 'self_loop' ELSE 'kept' END AS outcome FROM relation_lines),
all_outcomes AS (SELECT * FROM (VALUES ('missing_target'), ('empty_target'), ('self_loop'), ('kept')) t(outcome))
SELECT a.outcome, count(o.outcome) AS lines FROM all_outcomes a LEFT JOIN outcome o ON a.outcome = o.outcome
GROUP BY a.outcome
