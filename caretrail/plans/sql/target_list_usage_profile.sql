WITH views AS (
    SELECT list_name, e.* FROM load_clean_events e
    JOIN (SELECT DISTINCT list_name, dg_id FROM list_members) USING (dg_id) WHERE session_id IS NOT NULL
), device_rows AS (
    SELECT * FROM views JOIN devices USING (machine_fingerprint)
), clock AS (
    SELECT *, unnest(['hour', 'dow']) AS breakdown, unnest([hour(event_ts), isodow(event_ts) - 1]) AS bucket FROM views
), calendar AS (
    SELECT *, unnest(['month', 'week']) AS breakdown, unnest([month(event_ts), week(event_ts)]) AS bucket FROM device_rows
)
SELECT list_name, breakdown, NULL::VARCHAR AS label, bucket::INTEGER AS bucket, NULL::BIGINT AS page_views,
    NULL::BIGINT AS visitors, count(DISTINCT session_id) AS sessions, NULL::DOUBLE AS mean_sessions
FROM clock GROUP BY 1, 2, 4
UNION ALL
SELECT list_name, 'platform', platform, NULL, count(*), count(DISTINCT dg_id), NULL, NULL
FROM device_rows WHERE platform IS NOT NULL GROUP BY 1, 3
UNION ALL
SELECT list_name, breakdown, coalesce(mobile, ''), bucket::INTEGER, NULL, count(DISTINCT dg_id), NULL,
    count(DISTINCT (dg_id, session_id)) / count(DISTINCT dg_id)
FROM calendar GROUP BY 1, 2, 3, 4
UNION ALL
SELECT list_name, 'specialty', coalesce(primary_specialty, ''), NULL, NULL, count(DISTINCT dg_id),
    count(DISTINCT session_id), count(DISTINCT session_id) / count(DISTINCT dg_id)
FROM device_rows JOIN list_members USING (list_name, dg_id) GROUP BY 1, 3
