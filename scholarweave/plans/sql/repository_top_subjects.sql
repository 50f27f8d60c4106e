-- The twenty most frequent whole subject strings other than UNSPECIFIED.
WITH c AS (SELECT subject, count(*) AS records FROM repository_records
           WHERE subject IS NOT NULL AND subject <> 'UNSPECIFIED' GROUP BY subject)
SELECT subject, records, CAST(row_number() OVER (ORDER BY records DESC, subject) AS INTEGER) AS rank
FROM c ORDER BY records DESC, subject LIMIT 20
