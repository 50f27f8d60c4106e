-- Whitelisted researchers with the most titled records.
WITH c AS (SELECT research_name AS researcher, count(*) AS records FROM repository_records
           WHERE title IS NOT NULL AND research_name IN (SELECT researcher FROM scholar_whitelist)
           GROUP BY research_name)
SELECT researcher, records, CAST(row_number() OVER (ORDER BY records DESC, researcher) AS INTEGER) AS rank
FROM c ORDER BY records DESC, researcher LIMIT 20
