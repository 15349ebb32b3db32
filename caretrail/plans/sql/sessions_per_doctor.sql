SELECT coalesce(primary_specialty, '') AS primary_specialty, count(DISTINCT dg_id) AS doctors,
    count(DISTINCT session_id) AS sessions, sessions / doctors AS sessions_per_doc
FROM load_clean_events JOIN visitors USING (dg_id) WHERE session_id IS NOT NULL GROUP BY 1
