WITH pairs AS (
    SELECT * FROM authorized_share_monthly JOIN disease_bridge USING (url_category_id)
)
SELECT level, name, month, sum(authorized_visits)::BIGINT AS authorized_visits,
    sum(identified_visits)::BIGINT AS identified_visits, sum(unk_sessions)::BIGINT AS unk_sessions,
    sum(total_visits)::BIGINT AS total_visits, sum(authorized_visits) / nullif(sum(total_visits), 0) AS pct_authorized,
    (SELECT count(DISTINCT url_category_id) FROM pairs o WHERE o.level = p.level AND o.name = p.name) AS num_sites
FROM pairs p GROUP BY level, name, month
