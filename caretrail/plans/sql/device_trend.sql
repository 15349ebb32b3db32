WITH touches AS (
    SELECT dg_id, session_id, coalesce(mobile, '') AS mobile, unnest(['month', 'week']) AS grain,
        unnest([month(event_ts), week(event_ts)]) AS period_no
    FROM attach_devices WHERE dg_id IS NOT NULL AND session_id IS NOT NULL
)
SELECT grain, mobile, period_no::INTEGER AS period_no, count(DISTINCT dg_id) AS visitors,
    count(DISTINCT (dg_id, session_id)) / count(DISTINCT dg_id) AS mean_sessions
FROM touches GROUP BY ALL
