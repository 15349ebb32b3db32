SELECT row_number() OVER (ORDER BY d.line_no, c.url_category_id) - 1 AS url_category_id,
    d.line_no, c.url_category_id AS old_url_category_id, d.first_view AS dt_first_view, d.site AS url,
    d.category AS site_category, d.sub_category AS site_sub_category, d.disease_area AS disease_category,
    d.disease_name AS disease, d.sub_disease, c.pharma_firm
FROM catalog_delivery d LEFT JOIN url_categories c ON c.url = d.site
WHERE d.site <> ''
