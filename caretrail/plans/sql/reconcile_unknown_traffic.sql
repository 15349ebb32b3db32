WITH days AS (
    SELECT url_category_id, month(dt)::INTEGER AS month, count(*) AS days_identified,
        count(*) - count(unk_sessions) AS days_without_unknown
    FROM authorized_share_daily GROUP BY ALL
), lost AS (
    SELECT url_category_id, month(dt)::INTEGER AS month, sum(unk_sessions)::BIGINT AS lost_sessions
    FROM url_categories JOIN keys_of_all_urls USING (url) JOIN unknown_sessions_daily USING (root)
    ANTI JOIN pharma_activity_daily USING (url_category_id, dt)
    GROUP BY ALL
)
SELECT url_category_id, month, pct_authorized, days_identified, days_without_unknown,
    coalesce(lost_sessions, 0) AS lost_unk_sessions,
    authorized_visits / nullif(identified_visits + coalesce(unk_sessions, 0), 0) AS pct_zero_filled,
    authorized_visits / nullif(identified_visits + coalesce(unk_sessions, 0) + lost_unk_sessions, 0) AS pct_all_traffic
FROM authorized_share_monthly JOIN days USING (url_category_id, month) LEFT JOIN lost USING (url_category_id, month)
