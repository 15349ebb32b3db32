SELECT * FROM catalog_versions JOIN keys_of_all_urls USING (url)
WHERE clean_url IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY edition, clean_url ORDER BY url_category_id) = 1
