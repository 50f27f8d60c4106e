-- Top twenty vertices by distinct collaborators, ties by id.
WITH e AS (SELECT name1 AS src, name2 AS dst, total_paper_count AS papers, total_citations_achieved AS citations FROM coauthor_edges WHERE name1 IN (SELECT id FROM author_vertices) AND name2 IN (SELECT id FROM author_vertices)),
nb AS (SELECT DISTINCT id, n FROM (SELECT src AS id, dst AS n FROM e WHERE src <> dst
                                   UNION ALL SELECT dst, src FROM e WHERE src <> dst)),
c AS (SELECT id, count(*) AS collaborators FROM nb GROUP BY id),
p AS (SELECT id, sum(papers) AS papers FROM (SELECT src AS id, papers FROM e WHERE src <> dst
                                             UNION ALL SELECT dst, papers FROM e WHERE src <> dst)
      GROUP BY id),
r AS (SELECT v.id, v.unique_author AS name, v.job_title,
             coalesce(c.collaborators, 0) AS collaborators, CAST(coalesce(p.papers, 0) AS BIGINT) AS papers
      FROM author_vertices v LEFT JOIN c ON c.id = v.id LEFT JOIN p ON p.id = v.id)
SELECT CAST(row_number() OVER (ORDER BY collaborators DESC, id) AS INTEGER) AS rank, id, name,
       job_title, collaborators, papers
FROM r ORDER BY collaborators DESC, id LIMIT 20
