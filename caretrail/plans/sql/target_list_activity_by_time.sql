WITH touches AS (
    SELECT list_name, session_id, unnest(['hour', 'dow']) AS time_unit,
        unnest([hour(event_ts), isodow(event_ts) - 1]) AS bucket
    FROM load_clean_events JOIN list_members USING (dg_id) WHERE session_id IS NOT NULL
)
SELECT list_name, time_unit, bucket::INTEGER AS bucket, count(DISTINCT session_id) AS sessions FROM touches GROUP BY ALL
