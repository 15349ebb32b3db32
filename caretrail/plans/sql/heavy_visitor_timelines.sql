SELECT dg_id, row_number() OVER (PARTITION BY dg_id ORDER BY event_ts NULLS LAST, event_id) AS step_no,
    event_id, session_id, event_ts, url
FROM web_events JOIN sessions_per_visitor USING (dg_id) WHERE sessions > 200
