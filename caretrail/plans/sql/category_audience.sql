WITH counted AS (
    SELECT *, (
        SELECT count(*) FROM categorize_events_single JOIN web_events e USING (event_id)
        WHERE e.dg_id = v.dg_id AND site_category = 'Pharma'
    ) AS views
    FROM visitors v
)
SELECT coalesce(primary_specialty, '') AS primary_specialty, count(*) AS visitors,
    count(*) FILTER (views > 0) AS active_visitors, sum(views)::BIGINT AS page_views,
    coalesce(sum(views) FILTER (identity_type = 'AUT'), 0)::BIGINT AS authorized_page_views
FROM counted GROUP BY 1
