-- Pairs of terms sharing a record, weighted by the number of such records.
WITH r AS (SELECT DISTINCT title, keywords FROM repository_records WHERE keywords IS NOT NULL),
rt AS (SELECT row_number() OVER () AS rid, list_distinct(list_filter(list_transform(string_split(keywords, ';'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '')) AS terms FROM r),
t AS (SELECT rid, unnest(terms) AS keyword FROM rt),
v AS (SELECT keyword, CAST(row_number() OVER (ORDER BY keyword) - 1 AS BIGINT) AS id
      FROM (SELECT DISTINCT keyword FROM t))
SELECT va.id AS src, vb.id AS dst, CAST(count(*) AS DOUBLE) AS weight
FROM t a JOIN t b ON a.rid = b.rid AND a.keyword < b.keyword
JOIN v va ON va.keyword = a.keyword JOIN v vb ON vb.keyword = b.keyword
GROUP BY 1, 2
