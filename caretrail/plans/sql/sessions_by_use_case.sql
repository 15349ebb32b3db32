WITH labels AS (
    SELECT session_id, unnest(['three_way', 'four_way', 'detailed']) AS scheme,
        unnest([use_case, use_case_four, use_case_detailed]) AS use_case
    FROM label_events JOIN web_events USING (event_id)
)
SELECT scheme, use_case, count(*) AS page_views, count(DISTINCT session_id) AS sessions
FROM labels WHERE use_case IS NOT NULL GROUP BY ALL
