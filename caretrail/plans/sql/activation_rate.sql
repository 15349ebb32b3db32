WITH members AS (
    SELECT 'professional_designation' AS dimension, professional_designation AS group_value, dg_id
    FROM visitors WHERE professional_designation IS NOT NULL
    UNION ALL SELECT 'grad_year', grad_year::VARCHAR, dg_id FROM visitors WHERE grad_year > 1950
)
SELECT dimension, group_value, count(DISTINCT m.dg_id) AS visitors, count(DISTINCT e.dg_id) AS active_visitors,
    count(DISTINCT e.dg_id) / count(DISTINCT m.dg_id) AS pct_active
FROM members m LEFT JOIN web_events e ON e.dg_id = m.dg_id
GROUP BY ALL
