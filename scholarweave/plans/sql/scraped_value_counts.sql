-- Frequency of each raw value of four scrape columns, NULL included.
SELECT 'owner_name' AS "column", owner_name AS value, count(*) AS rows FROM scraped_articles GROUP BY owner_name
UNION ALL SELECT 'date', date, count(*) FROM scraped_articles GROUP BY date
UNION ALL SELECT 'journal', journal, count(*) FROM scraped_articles GROUP BY journal
UNION ALL SELECT 'publisher', publisher, count(*) FROM scraped_articles GROUP BY publisher
