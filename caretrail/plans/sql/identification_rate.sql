SELECT count(*) AS site_months, avg(identified_visits / nullif(total_visits, 0)) AS mean_pct_identified,
    sum(identified_visits) / nullif(sum(total_visits), 0) AS pooled_pct_identified
FROM authorized_share_monthly WHERE total_visits IS NOT NULL
