SELECT frequency_category, coalesce(site_category, '') AS site_category, count(*) AS sessions,
    count(DISTINCT dg_id) AS visitors, sum(page_views)::BIGINT AS page_views,
    count(*) / sum(count(*)) OVER (PARTITION BY frequency_category) AS share
FROM build_sessions JOIN visit_frequency USING (dg_id) GROUP BY 1, 2
