WITH gaps AS (
    SELECT *, epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (PARTITION BY dg_id ORDER BY event_ts, event_id) AS gap
    FROM load_clean_events WHERE dg_id IS NOT NULL
), numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 30 * 60 * 1000000) OVER (PARTITION BY dg_id ORDER BY event_ts) AS visit_no
    FROM gaps
), spread AS (
    SELECT session_id, count(DISTINCT (dg_id, visit_no)) AS n_visits FROM numbered GROUP BY ALL
)
SELECT dg_id, visit_no, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS page_views,
    count(*) FILTER (session_id IS NULL) AS views_without_session, count(DISTINCT session_id) AS source_sessions,
    coalesce(max(n_visits) > 1, false) AS session_runs_on
FROM numbered LEFT JOIN spread USING (session_id) GROUP BY dg_id, visit_no
