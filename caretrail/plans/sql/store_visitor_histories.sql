SELECT visitor_id, dg_id, npi_number, (SELECT count(*) FROM load_clean_events e WHERE e.dg_id = v.dg_id) AS page_views
FROM visitors v
