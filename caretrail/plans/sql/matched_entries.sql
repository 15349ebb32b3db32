WITH candidates AS (
    SELECT editions.edition, e.event_id, e.dg_id, e.session_id, e.event_ts, e.url,
        c.url_category_id, c.url AS category_url, c.site_category, c.site_sub_category,
        c.disease_category, c.disease, c.pharma_firm,
        coalesce(c.clean_url = k.clean_url, false) AS same_url,
        coalesce(c.clean_url = k.clean_url
            OR contains(c.clean_url, '/') AND contains(k.clean_url, '/')
            AND split_part(c.clean_url, '/', 2) = split_part(k.clean_url, '/', 2), false) AS fits
    FROM load_clean_events e
    JOIN (VALUES ('current'), ('next')) editions(edition) ON true
    LEFT JOIN keys_of_all_urls k ON k.url = e.url
    LEFT JOIN catalog_entries c ON c.root = k.root AND c.edition = editions.edition
)
SELECT * FROM candidates QUALIFY fits OR NOT bool_or(fits) OVER (PARTITION BY edition, event_id)
