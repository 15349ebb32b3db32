WITH means AS (
    SELECT list_name, primary_specialty, count(*) AS active_visitors,
        fsum(sessions_per_month) / count(*) AS mean_sessions_per_month
    FROM list_members JOIN visitor_measures USING (dg_id)
    WHERE primary_specialty IS NOT NULL GROUP BY list_name, primary_specialty HAVING count(*) >= 10
)
SELECT *,
    row_number() OVER (PARTITION BY list_name ORDER BY mean_sessions_per_month, primary_specialty) = 1 AS least_active,
    row_number() OVER (PARTITION BY list_name ORDER BY mean_sessions_per_month DESC, primary_specialty) = 1 AS most_active
FROM means
