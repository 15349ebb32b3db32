SELECT url, clean_url, root, count(*) AS page_views
FROM web_events JOIN keys_of_all_urls USING (url)
GROUP BY ALL
