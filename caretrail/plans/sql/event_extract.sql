SELECT event_id, url_category_id, dg_id, CASE WHEN identity_type = 'AUT' THEN 1 ELSE 0 END AS authorized,
    identity_type, npi_number, primary_specialty, event_ts, site_category, site_sub_category, disease_category, disease
FROM categorize_events JOIN visitors USING (dg_id)
