SELECT * FROM categorize_events JOIN visitors USING (dg_id) WHERE site_category = 'Pharma'
