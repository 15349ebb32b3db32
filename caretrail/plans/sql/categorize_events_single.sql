SELECT event_id, url_category_id, category_url, site_category, site_sub_category, disease_category, disease,
    pharma_firm, entry_count
FROM best_entries WHERE edition = 'current'
