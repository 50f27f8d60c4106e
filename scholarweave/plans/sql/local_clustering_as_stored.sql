-- e / (k (k - 1)) with e the ordered neighbour pairs joined by a stored edge; 0 when k < 2.
WITH e AS (SELECT name1 AS src, name2 AS dst, total_paper_count AS papers, total_citations_achieved AS citations FROM coauthor_edges WHERE name1 IN (SELECT id FROM author_vertices) AND name2 IN (SELECT id FROM author_vertices)),
s AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst),
nb AS (SELECT a AS id, b AS n FROM s UNION ALL SELECT b, a FROM s),
k AS (SELECT id, count(*) AS k FROM nb GROUP BY id),
t AS (SELECT x.id, count(*) AS t FROM nb x JOIN nb y ON x.id = y.id AND x.n < y.n
      JOIN s z ON z.a = x.n AND z.b = y.n GROUP BY x.id),
dir AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst),
ee AS (SELECT x.id, count(*) AS e FROM nb x JOIN nb y ON x.id = y.id AND x.n <> y.n
       JOIN dir d ON d.src = x.n AND d.dst = y.n GROUP BY x.id)
SELECT v.id, CASE WHEN coalesce(k.k, 0) < 2 THEN 0.0
                  ELSE 1.0 * coalesce(ee.e, 0) / (k.k * (k.k - 1)) END AS coefficient
FROM author_vertices v LEFT JOIN k ON k.id = v.id LEFT JOIN ee ON ee.id = v.id
