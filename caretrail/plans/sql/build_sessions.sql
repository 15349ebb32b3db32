WITH firsts AS (
    SELECT *, count(*) OVER (PARTITION BY session_id) AS page_views
    FROM labelled_rows WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_id, url_category_id) = 1
)
SELECT session_id, event_id, dg_id, event_ts, site_category, site_sub_category, disease_category, disease,
    pharma_firm, use_case, quarter, page_views
FROM firsts JOIN visitors USING (dg_id)
