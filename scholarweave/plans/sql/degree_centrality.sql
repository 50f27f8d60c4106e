-- In, out and total edge-row counts per vertex.
WITH e AS (SELECT name1 AS src, name2 AS dst, total_paper_count AS papers, total_citations_achieved AS citations FROM coauthor_edges WHERE name1 IN (SELECT id FROM author_vertices) AND name2 IN (SELECT id FROM author_vertices)),
ins AS (SELECT dst AS id, count(*) AS n FROM e GROUP BY dst),
outs AS (SELECT src AS id, count(*) AS n FROM e GROUP BY src)
SELECT v.id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree,
       coalesce(i.n, 0) + coalesce(o.n, 0) AS degree
FROM author_vertices v LEFT JOIN ins i ON i.id = v.id LEFT JOIN outs o ON o.id = v.id
