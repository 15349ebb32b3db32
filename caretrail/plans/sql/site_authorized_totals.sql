WITH totals AS (
    SELECT category_url AS url, count(*) FILTER (identity_type = 'AUT') AS authorized_visits, count(*) AS total_visits
    FROM pharma_rows GROUP BY category_url
)
SELECT row_number() OVER (ORDER BY url_category_id) - 1 AS pharma_id, url_category_id, url,
    coalesce(disease_category, '') AS disease_category, coalesce(disease, '') AS disease,
    authorized_visits, total_visits, authorized_visits / total_visits AS pct_authorized
FROM url_categories JOIN totals USING (url)
