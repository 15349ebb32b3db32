SELECT list_name, count(m.dg_id) AS members, count(v.dg_id) AS active_members,
    100 * active_members / nullif(members, 0) AS pct_active,
    count(*) FILTER (frequency_category = 'Less than 1 visit a month') AS low_frequency,
    count(*) FILTER (frequency_category = '1-10 times per month') AS mid_frequency,
    count(*) FILTER (frequency_category = 'More than 10x per month') AS high_frequency,
    100 * count(*) FILTER (v.urls_per_session > 1) / nullif(count(v.urls_per_session), 0) AS pct_multi_page,
    fsum(v.urls_per_session) / count(v.urls_per_session) AS mean_urls_per_session
FROM (SELECT DISTINCT list_name FROM target_lists)
LEFT JOIN list_members m USING (list_name)
LEFT JOIN visitor_measures v ON v.dg_id = m.dg_id
GROUP BY list_name
