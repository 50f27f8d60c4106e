-- Per member: distinct profile lines and distinct titled repository records, with dense ranks.
WITH m AS (SELECT roster_pos, regexp_replace(researcher, '^\s+|\s+$', '', 'g') AS researcher FROM faculty_roster),
p AS (SELECT regexp_replace(owner, '^\s+|\s+$', '', 'g') AS researcher, count(DISTINCT row_pos) AS n FROM profile_papers GROUP BY 1),
r AS (SELECT regexp_replace(research_name, '^\s+|\s+$', '', 'g') AS researcher, count(DISTINCT id_code) AS n FROM repository_records
      WHERE title IS NOT NULL GROUP BY 1),
j AS (SELECT m.researcher, m.roster_pos, coalesce(p.n, 0) AS profile_papers, coalesce(r.n, 0) AS repository_records
      FROM m LEFT JOIN p ON p.researcher = m.researcher LEFT JOIN r ON r.researcher = m.researcher)
SELECT researcher, roster_pos, profile_papers, repository_records,
       CAST(dense_rank() OVER (ORDER BY profile_papers DESC) AS INTEGER) AS profile_rank,
       CAST(dense_rank() OVER (ORDER BY repository_records DESC) AS INTEGER) AS repository_rank
FROM j
