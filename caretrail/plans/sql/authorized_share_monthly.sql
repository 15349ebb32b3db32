WITH months AS (
    SELECT url_category_id, month(dt)::INTEGER AS month, sum(authorized_visits)::BIGINT AS authorized_visits,
        sum(identified_visits)::BIGINT AS identified_visits, sum(unk_sessions)::BIGINT AS unk_sessions,
        sum(total_visits)::BIGINT AS total_visits
    FROM authorized_share_daily GROUP BY ALL
)
SELECT *, authorized_visits / nullif(total_visits, 0) AS pct_authorized
FROM url_categories JOIN months USING (url_category_id)
