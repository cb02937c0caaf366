-- Every relation line as a title pair; an empty dst with no further field is NULL.
SELECT line_id, src, CASE WHEN dst = '' AND rest IS NULL THEN NULL ELSE dst END AS dst FROM relation_lines
