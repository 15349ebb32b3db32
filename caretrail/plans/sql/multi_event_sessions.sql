SELECT session_id, count(*) AS page_views, row_number() OVER (ORDER BY count(*) DESC, session_id) AS place
FROM web_events WHERE session_id IS NOT NULL GROUP BY session_id HAVING count(*) > 1
