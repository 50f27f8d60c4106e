-- Per owner as stored: rows, lines, repeats and titles shared with other owners.
WITH k AS (SELECT owner, row_pos, lower(regexp_replace(title, '^\s+|\s+$', '', 'g')) AS t FROM profile_papers),
o AS (SELECT owner, count(*) AS rows, count(DISTINCT row_pos) AS lines, count(DISTINCT t) AS titles
      FROM k GROUP BY owner),
ot AS (SELECT DISTINCT owner, t FROM k),
sh AS (SELECT t FROM ot GROUP BY t HAVING count(*) > 1),
s AS (SELECT owner, count(*) AS shared_titles FROM ot WHERE t IN (SELECT t FROM sh) GROUP BY owner)
SELECT o.owner, o.rows, o.lines, o.rows - o.lines AS repeated_rows, o.titles,
       o.lines - o.titles AS repeated_titles, coalesce(s.shared_titles, 0) AS shared_titles
FROM o LEFT JOIN s ON s.owner = o.owner
