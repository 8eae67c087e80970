-- The hundred most visited page urls by number of events, ties by url.
SELECT page_url, count(*) AS n FROM app_events WHERE page_url IS NOT NULL
GROUP BY page_url ORDER BY n DESC, page_url LIMIT 100
