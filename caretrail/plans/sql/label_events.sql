SELECT event_id, url_category_id, use_case, use_case_four,
    CASE WHEN use_case_four = 'publication_research' THEN 'Publication Research'
        WHEN use_case_four = 'education_tools' THEN 'Education/Tools'
        WHEN use_case_four = 'social_professional' THEN 'Professional/Social Media'
        WHEN use_case_four = 'other' THEN 'Other'
        WHEN regexp_full_match(site_sub_category, '[\t-\r ]*Branded (HCP|Consumer)[\t-\r ]*') THEN 'Branded Pharma'
        WHEN regexp_full_match(site_sub_category, '[\t-\r ]*Unbranded (HCP|Consumer)[\t-\r ]*') THEN 'Unbranded Pharma'
        END AS use_case_detailed,
    quarter, dt, hour(event_ts)::INTEGER AS hour, (isodow(dt) - 1)::INTEGER AS dow, week(dt)::INTEGER AS week,
    month(dt)::INTEGER AS month, monthname(dt) AS month_name, year(dt)::INTEGER AS year
FROM labelled_rows
