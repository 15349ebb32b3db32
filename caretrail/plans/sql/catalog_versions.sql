SELECT 'current' AS edition, * FROM url_categories
UNION ALL BY NAME
SELECT 'next' AS edition, * EXCLUDE (line_no, old_url_category_id) FROM merge_catalog_versions
