-- The twenty heaviest merged pairs with both names.
WITH e AS (SELECT name1 AS src, name2 AS dst, total_paper_count AS papers, total_citations_achieved AS citations FROM coauthor_edges WHERE name1 IN (SELECT id FROM author_vertices) AND name2 IN (SELECT id FROM author_vertices)),
m AS (SELECT least(src, dst) AS lo, greatest(src, dst) AS hi,
             CAST(sum(papers) AS BIGINT) AS papers, CAST(sum(citations) AS BIGINT) AS citations,
             CAST(sum(papers) + 0.5 * sum(citations) AS DOUBLE) AS weight
      FROM e WHERE src <> dst GROUP BY 1, 2),
t AS (SELECT * FROM m WHERE weight IS NOT NULL ORDER BY weight DESC, lo, hi LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY weight DESC, lo, hi) AS INTEGER) AS rank, t.lo, t.hi,
       a.unique_author AS lo_name, b.unique_author AS hi_name, t.papers, t.citations, t.weight
FROM t JOIN author_vertices a ON a.id = t.lo JOIN author_vertices b ON b.id = t.hi
