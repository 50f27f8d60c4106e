-- NULL count of every repository column.
SELECT 'research_name' AS "column", count(*) FILTER (WHERE "research_name" IS NULL) AS nulls, count(*) AS rows FROM repository_records
UNION ALL
SELECT 'title' AS "column", count(*) FILTER (WHERE "title" IS NULL) AS nulls, count(*) AS rows FROM repository_records
UNION ALL
SELECT 'author_list' AS "column", count(*) FILTER (WHERE "author_list" IS NULL) AS nulls, count(*) AS rows FROM repository_records
UNION ALL
SELECT 'full_names' AS "column", count(*) FILTER (WHERE "full_names" IS NULL) AS nulls, count(*) AS rows FROM repository_records
UNION ALL
SELECT 'year' AS "column", count(*) FILTER (WHERE "year" IS NULL) AS nulls, count(*) AS rows FROM repository_records
UNION ALL
SELECT 'isbn' AS "column", count(*) FILTER (WHERE "isbn" IS NULL) AS nulls, count(*) AS rows FROM repository_records
UNION ALL
SELECT 'issn' AS "column", count(*) FILTER (WHERE "issn" IS NULL) AS nulls, count(*) AS rows FROM repository_records
UNION ALL
SELECT 'item_type' AS "column", count(*) FILTER (WHERE "item_type" IS NULL) AS nulls, count(*) AS rows FROM repository_records
UNION ALL
SELECT 'event_type' AS "column", count(*) FILTER (WHERE "event_type" IS NULL) AS nulls, count(*) AS rows FROM repository_records
UNION ALL
SELECT 'refereed' AS "column", count(*) FILTER (WHERE "refereed" IS NULL) AS nulls, count(*) AS rows FROM repository_records
UNION ALL
SELECT 'keywords' AS "column", count(*) FILTER (WHERE "keywords" IS NULL) AS nulls, count(*) AS rows FROM repository_records
UNION ALL
SELECT 'subject' AS "column", count(*) FILTER (WHERE "subject" IS NULL) AS nulls, count(*) AS rows FROM repository_records
UNION ALL
SELECT 'faculties' AS "column", count(*) FILTER (WHERE "faculties" IS NULL) AS nulls, count(*) AS rows FROM repository_records
UNION ALL
SELECT 'use_license' AS "column", count(*) FILTER (WHERE "use_license" IS NULL) AS nulls, count(*) AS rows FROM repository_records
UNION ALL
SELECT 'id_code' AS "column", count(*) FILTER (WHERE "id_code" IS NULL) AS nulls, count(*) AS rows FROM repository_records
UNION ALL
SELECT 'deposited_on' AS "column", count(*) FILTER (WHERE "deposited_on" IS NULL) AS nulls, count(*) AS rows FROM repository_records
UNION ALL
SELECT 'published_in' AS "column", count(*) FILTER (WHERE "published_in" IS NULL) AS nulls, count(*) AS rows FROM repository_records
UNION ALL
SELECT 'publisher' AS "column", count(*) FILTER (WHERE "publisher" IS NULL) AS nulls, count(*) AS rows FROM repository_records
UNION ALL
SELECT 'official_url' AS "column", count(*) FILTER (WHERE "official_url" IS NULL) AS nulls, count(*) AS rows FROM repository_records
UNION ALL
SELECT 'funders' AS "column", count(*) FILTER (WHERE "funders" IS NULL) AS nulls, count(*) AS rows FROM repository_records
UNION ALL
SELECT 'additional_info' AS "column", count(*) FILTER (WHERE "additional_info" IS NULL) AS nulls, count(*) AS rows FROM repository_records
UNION ALL
SELECT 'tweets' AS "column", count(*) FILTER (WHERE "tweets" IS NULL) AS nulls, count(*) AS rows FROM repository_records
UNION ALL
SELECT 'mendeley_readers' AS "column", count(*) FILTER (WHERE "mendeley_readers" IS NULL) AS nulls, count(*) AS rows FROM repository_records
