SELECT dg_id, count(*) AS total_sessions,
    count(*) FILTER (use_case = 'pharma_device') AS pharma,
    count(*) FILTER (use_case = 'publications_ed_tools') AS publications,
    count(*) FILTER (use_case = 'professional_social_media') AS social,
    count(*) FILTER (use_case = 'other') AS other,
    list(DISTINCT use_case ORDER BY use_case) AS use_cases, count(DISTINCT use_case)::INTEGER AS number_use_cases
FROM build_sessions GROUP BY dg_id
