WITH days AS (
    SELECT c.url_category_id, c.url, root, coalesce(c.pharma_firm, '') AS pharma_firm, event_ts::DATE AS dt,
        count(*) FILTER (identity_type = 'AUT') AS authorized, count(*) AS identified
    FROM pharma_rows v JOIN url_categories c ON c.url = v.category_url JOIN keys_of_all_urls k ON k.url = c.url
    GROUP BY ALL
)
SELECT CASE WHEN url IS NULL THEN 'firm' ELSE 'site' END AS level, pharma_firm, url,
    sum(authorized)::BIGINT AS authorized_visits, sum(identified + unk_sessions)::BIGINT AS total_visits,
    authorized_visits / nullif(total_visits, 0) AS pct_authorized
FROM days LEFT JOIN unknown_sessions_daily USING (root, dt)
GROUP BY pharma_firm, ROLLUP (url)
