WITH audiences AS (
    SELECT * FROM list_members UNION ALL SELECT NULL, * FROM cohort
), firsts AS (
    SELECT list_name, dg_id, use_case
    FROM labelled_rows JOIN audiences USING (dg_id) WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY list_name, session_id ORDER BY event_id, url_category_id) = 1
), own_personas AS (
    SELECT list_name, dg_id,
        CASE WHEN 2 * count(*) FILTER (use_case = 'professional_social_media') > count(*) THEN 'butterfly'
            WHEN 2 * count(*) FILTER (use_case = 'pharma_device') >= count(*) THEN 'unicorn'
            WHEN 2 * count(*) FILTER (use_case = 'publications_ed_tools') >= count(*) THEN 'bookworm'
            ELSE 'cat?' END AS persona
    FROM firsts WHERE use_case <> 'other' GROUP BY ALL
)
SELECT a.* EXCLUDE (visitor_id, suspected_bot), (m.dg_id IS NOT NULL)::INTEGER AS has_event, m.* EXCLUDE (dg_id), persona
FROM audiences a
LEFT JOIN visitor_measures m ON m.dg_id = a.dg_id
LEFT JOIN own_personas p ON p.dg_id = a.dg_id AND p.list_name IS NOT DISTINCT FROM a.list_name
