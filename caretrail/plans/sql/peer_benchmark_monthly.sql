WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY level, name) AS listings FROM disease_bridge
)
SELECT url_category_id, url AS pharma_site, pharma_firm, month, NULL AS disease_category, NULL AS disease,
    NULL AS num_sites, authorized_visits, total_visits, pct_authorized
FROM authorized_share_monthly
UNION ALL
SELECT url_category_id, url, pharma_firm, month, CASE level WHEN 'disease_category' THEN name END,
    CASE level WHEN 'disease' THEN name END, listings, authorized_visits, total_visits, pct_authorized
FROM url_categories JOIN sized USING (url_category_id) JOIN authorized_share_by_disease USING (level, name)
WHERE listings > 3 AND url_category_id IN (SELECT url_category_id FROM authorized_share_monthly)
