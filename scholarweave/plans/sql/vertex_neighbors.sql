-- Ordered neighbour pairs (self-loops excluded) with the number of edge rows between them.
WITH e AS (SELECT name1 AS src, name2 AS dst, total_paper_count AS papers, total_citations_achieved AS citations FROM coauthor_edges WHERE name1 IN (SELECT id FROM author_vertices) AND name2 IN (SELECT id FROM author_vertices)),
b AS (SELECT src AS id, dst AS neighbor FROM e WHERE src <> dst
      UNION ALL SELECT dst, src FROM e WHERE src <> dst)
SELECT id, neighbor, count(*) AS multiplicity FROM b GROUP BY id, neighbor
