-- Cleaned scrape rows: roster owners, plausible dates, parsed counts.
SELECT regexp_replace(owner_name, '^\s+|\s+$', '', 'g') AS owner, title, authors, conference, journal, publisher,
       CASE WHEN citation = 'Unknown' THEN NULL ELSE TRY_CAST(citation AS BIGINT) END AS citations,
       CASE WHEN date = 'Unknown' THEN NULL ELSE TRY_CAST(date AS INTEGER) END AS year
FROM scraped_articles
WHERE regexp_replace(owner_name, '^\s+|\s+$', '', 'g') IN (SELECT regexp_replace(researcher, '^\s+|\s+$', '', 'g') FROM faculty_roster)
  AND date IS NOT NULL AND date NOT IN ('85', '1963', '1976', '1978', '2031')
  AND citation IS NOT NULL AND (citation = 'Unknown' OR regexp_full_match(citation, '[0-9]+'))
  AND publisher IS NOT NULL
