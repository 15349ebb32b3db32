SELECT session_id, event_ts, dg_id, npi_number, primary_specialty, primary_specialty_group, site_category,
    site_sub_category, disease_category, disease, pharma_firm,
    (SELECT first(use_case_four ORDER BY url_category_id) FROM labelled_rows r WHERE r.event_id = s.event_id) AS use_case,
    page_views
FROM build_sessions s JOIN visitors USING (dg_id)
