WITH visits AS (
    SELECT * FROM pharma_rows
    QUALIFY row_number() OVER (PARTITION BY dg_id, session_id, category_url ORDER BY event_id) = 1
)
SELECT c.url_category_id, c.url, root, coalesce(c.pharma_firm, '') AS pharma_firm, event_ts::DATE AS dt,
    count(*) FILTER (identity_type = 'AUT') AS authorized_visits, count(*) AS identified_visits
FROM visits v JOIN url_categories c ON c.url = v.category_url JOIN keys_of_all_urls k ON k.url = c.url
GROUP BY ALL
