WITH per_session AS (
    SELECT dg_id, count(DISTINCT url) AS urls
    FROM load_clean_events WHERE session_id IS NOT NULL GROUP BY dg_id, session_id
)
SELECT dg_id, count(*) AS sessions, sum(urls) / count(*) AS urls_per_session FROM per_session GROUP BY dg_id
