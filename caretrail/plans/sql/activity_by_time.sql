WITH touches AS (
    SELECT session_id, unnest(['hour', 'dow']) AS time_unit, unnest([hour(event_ts), isodow(event_ts) - 1]) AS bucket
    FROM web_events WHERE event_ts IS NOT NULL AND session_id IS NOT NULL
)
SELECT time_unit, bucket::INTEGER AS bucket, count(DISTINCT session_id) AS sessions FROM touches GROUP BY ALL
