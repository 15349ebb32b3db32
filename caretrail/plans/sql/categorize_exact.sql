SELECT event_id, url_category_id, e.url, site_category, site_sub_category, disease_category, disease
FROM load_clean_events e JOIN url_categories c ON e.url = replace(c.url, 'http://', '')
