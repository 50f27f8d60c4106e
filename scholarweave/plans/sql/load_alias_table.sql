-- Trimmed alias to the trimmed author of its latest row.
SELECT alias, arg_max(author, row_pos) AS author, max(row_pos) AS row_pos
FROM (SELECT regexp_replace(alias, '^\s+|\s+$', '', 'g') AS alias, regexp_replace(author, '^\s+|\s+$', '', 'g') AS author, row_pos FROM name_aliases)
GROUP BY alias
