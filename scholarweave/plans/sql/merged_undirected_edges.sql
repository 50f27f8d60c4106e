-- One row per unordered pair of distinct vertices with copies and summed counts.
WITH e AS (SELECT name1 AS src, name2 AS dst, total_paper_count AS papers, total_citations_achieved AS citations FROM coauthor_edges WHERE name1 IN (SELECT id FROM author_vertices) AND name2 IN (SELECT id FROM author_vertices))
SELECT least(src, dst) AS lo, greatest(src, dst) AS hi, count(*) AS copies,
       CAST(sum(papers) AS BIGINT) AS papers, CAST(sum(citations) AS BIGINT) AS citations,
       CAST(sum(papers) + 0.5 * sum(citations) AS DOUBLE) AS weight
FROM e WHERE src <> dst GROUP BY 1, 2
