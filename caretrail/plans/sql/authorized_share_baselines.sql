WITH totals AS (
    SELECT 'pharma_firm' AS level, pharma_firm AS name, count(*) AS site_months,
        count(total_visits) AS site_months_with_total, sum(authorized_visits)::BIGINT AS authorized_visits,
        sum(total_visits)::BIGINT AS total_visits
    FROM authorized_share_monthly WHERE pharma_firm IS NOT NULL GROUP BY pharma_firm
    UNION ALL
    SELECT 'disease_category', disease_category, count(*), count(total_visits), sum(authorized_visits)::BIGINT,
        sum(total_visits)::BIGINT
    FROM authorized_share_monthly WHERE disease_category IS NOT NULL GROUP BY disease_category
    UNION ALL
    SELECT 'overall', NULL, count(*), count(total_visits), sum(authorized_visits)::BIGINT, sum(total_visits)::BIGINT
    FROM authorized_share_monthly
)
SELECT *, authorized_visits / nullif(total_visits, 0) AS pct_authorized FROM totals
