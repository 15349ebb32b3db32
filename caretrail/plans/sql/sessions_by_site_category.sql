WITH cells AS (
    SELECT list_name, session_id, coalesce(site_category, '') AS site_category,
        unnest(['site_sub_category', 'disease_category']) AS breakdown,
        unnest([coalesce(site_sub_category, ''), coalesce(disease_category, '')]) AS detail
    FROM categorize_events JOIN list_members USING (dg_id)
)
SELECT list_name, breakdown, site_category, detail, site_category || ': ' || detail AS label,
    count(DISTINCT session_id) AS sessions
FROM cells GROUP BY ALL
