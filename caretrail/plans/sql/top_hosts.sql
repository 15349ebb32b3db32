SELECT list_name,
    (row_number() OVER (PARTITION BY list_name ORDER BY count(DISTINCT session_id) DESC, host))::INTEGER AS place,
    host, count(DISTINCT session_id) AS sessions
FROM load_clean_events JOIN list_members USING (dg_id)
WHERE host IS NOT NULL AND session_id IS NOT NULL GROUP BY list_name, host
QUALIFY place <= 10
