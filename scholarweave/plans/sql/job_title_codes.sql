-- Code per job title by order of first appearance (smallest id).
SELECT job_title, CAST(row_number() OVER (ORDER BY min(id)) - 1 AS INTEGER) AS code,
       min(id) AS first_id, count(*) AS vertices
FROM author_vertices GROUP BY job_title
