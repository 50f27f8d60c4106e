-- Vertices at distance 1, and at distance 1 or 2, of every vertex.
WITH e AS (SELECT name1 AS src, name2 AS dst, total_paper_count AS papers, total_citations_achieved AS citations FROM coauthor_edges WHERE name1 IN (SELECT id FROM author_vertices) AND name2 IN (SELECT id FROM author_vertices)),
s AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst),
nb AS (SELECT a AS id, b AS n FROM s UNION ALL SELECT b, a FROM s),
h1 AS (SELECT id, count(*) AS hop1 FROM nb GROUP BY id),
r AS (SELECT x.id, y.n AS t FROM nb x JOIN nb y ON y.id = x.n WHERE y.n <> x.id
      UNION SELECT id, n FROM nb),
h2 AS (SELECT id, count(*) AS hop2 FROM r GROUP BY id)
SELECT v.id, coalesce(h1.hop1, 0) AS hop1, coalesce(h2.hop2, 0) AS hop2
FROM author_vertices v LEFT JOIN h1 ON h1.id = v.id LEFT JOIN h2 ON h2.id = v.id
