-- The ten most frequent whole faculty strings other than UNSPECIFIED.
WITH c AS (SELECT faculties AS faculty, count(*) AS records FROM repository_records
           WHERE faculties IS NOT NULL AND faculties <> 'UNSPECIFIED' GROUP BY faculties)
SELECT faculty, records, CAST(row_number() OVER (ORDER BY records DESC, faculty) AS INTEGER) AS rank
FROM c ORDER BY records DESC, faculty LIMIT 10
