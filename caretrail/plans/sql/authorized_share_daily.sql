SELECT url_category_id, url, pharma_firm, dt, authorized_visits, identified_visits, unk_sessions,
    identified_visits + unk_sessions AS total_visits, authorized_visits / nullif(total_visits, 0) AS pct_authorized
FROM pharma_activity_daily LEFT JOIN unknown_sessions_daily USING (root, dt)
