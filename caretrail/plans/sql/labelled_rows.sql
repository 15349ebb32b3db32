SELECT *,
    CASE WHEN site_category IN ('Publisher', 'Reference Tool', 'Medical Education', 'Multi-Channel Marketing')
            THEN 'publications_ed_tools'
        WHEN site_category IN ('Pharma', 'Med Device') THEN 'pharma_device'
        WHEN site_category IN ('Professional Social', 'Medical Association', 'Recruiter') THEN 'professional_social_media'
        ELSE 'other' END AS use_case,
    CASE WHEN site_category = 'Publisher' THEN 'publication_research'
        WHEN use_case = 'publications_ed_tools' THEN 'education_tools'
        WHEN use_case = 'pharma_device' THEN 'pharma'
        WHEN use_case = 'professional_social_media' THEN 'social_professional'
        ELSE 'other' END AS use_case_four,
    CASE WHEN event_ts < '2017-05-01' THEN 'q1' WHEN event_ts < '2017-08-01' THEN 'q2' ELSE 'q3' END AS quarter,
    event_ts::DATE AS dt
FROM categorize_events
