SELECT coalesce(o.site_category, '') AS old_site_category, coalesce(n.site_category, '') AS new_site_category,
    count(*) AS page_views,
    count(*) FILTER (o.pharma_firm IS DISTINCT FROM n.pharma_firm) AS firm_changed,
    count(*) FILTER (o.pharma_firm IS NOT NULL AND n.pharma_firm IS NULL) AS firm_lost
FROM best_entries o JOIN best_entries n USING (event_id)
WHERE o.edition = 'current' AND n.edition = 'next'
GROUP BY ALL
