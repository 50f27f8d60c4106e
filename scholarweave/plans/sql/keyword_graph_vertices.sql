-- Distinct keyword terms of distinct (title, keywords) records, ids in code-point order.
WITH r AS (SELECT DISTINCT title, keywords FROM repository_records WHERE keywords IS NOT NULL),
t AS (SELECT unnest(list_distinct(list_filter(list_transform(string_split(keywords, ';'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''))) AS keyword FROM r),
c AS (SELECT keyword, count(*) AS records FROM t GROUP BY keyword)
SELECT CAST(row_number() OVER (ORDER BY keyword) - 1 AS BIGINT) AS id, keyword, records FROM c
