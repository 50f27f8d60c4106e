-- Latest capture per url (ties to the larger page_id) and the url's distinct captures.
SELECT url, arg_max(page_id, (fetched_at, page_id)) AS page_id, max(fetched_at) AS fetched_at,
       arg_max(html, (fetched_at, page_id)) AS html, count(DISTINCT page_id) AS captures
FROM profile_pages GROUP BY url
