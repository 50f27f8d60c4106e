-- Lines and distinct lower-cased titles per year value (NULL included).
WITH l AS (SELECT DISTINCT ON (row_pos) * FROM profile_papers)
SELECT year, count(*) AS lines, count(DISTINCT lower(regexp_replace(title, '^\s+|\s+$', '', 'g'))) AS titles FROM l GROUP BY year
