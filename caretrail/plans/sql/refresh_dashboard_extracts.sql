SELECT 'npi_summary' AS extract_name, count(*) AS row_count, count(DISTINCT dg_id) AS entity_count FROM npi_summary
UNION ALL SELECT 'npi_summary_target_lists', count(*), count(DISTINCT dg_id) FROM npi_summary_target_lists
UNION ALL SELECT 'session_extract', count(*), count(DISTINCT dg_id) FROM session_extract
UNION ALL SELECT 'visitor_personas', count(*), count(DISTINCT dg_id) FROM visitor_personas
UNION ALL SELECT 'authorized_share_monthly', count(*), count(DISTINCT url_category_id) FROM authorized_share_monthly
