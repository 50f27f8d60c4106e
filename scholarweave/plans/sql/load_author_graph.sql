-- Kept edge rows of the stored graph: both endpoints are known vertices; weight = papers + 0.5 * citations.
SELECT src, dst, papers, citations, CAST(papers + 0.5 * citations AS DOUBLE) AS weight
FROM (SELECT name1 AS src, name2 AS dst, total_paper_count AS papers, total_citations_achieved AS citations FROM coauthor_edges WHERE name1 IN (SELECT id FROM author_vertices) AND name2 IN (SELECT id FROM author_vertices)) e
