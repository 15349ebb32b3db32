WITH found AS (
    SELECT r.npi_number, v.visitor_id, v.dg_id, v.identity_type, e.event_id, e.session_id, e.event_ts, e.url,
        c.site_category, c.disease_category, c.pharma_firm
    FROM (SELECT DISTINCT npi_number FROM target_lists WHERE npi_number IS NOT NULL) r
    LEFT JOIN visitors v ON v.npi_number = r.npi_number
    LEFT JOIN load_clean_events e ON e.dg_id = v.dg_id
    LEFT JOIN categorize_events_single c ON c.event_id = e.event_id
)
SELECT npi_number,
    CASE WHEN dg_id IS NULL THEN 'unknown' WHEN event_id IS NULL THEN 'inactive' ELSE 'active' END AS status,
    visitor_id, dg_id,
    CASE WHEN dg_id IS NOT NULL THEN (identity_type IS NOT DISTINCT FROM 'AUT')::INTEGER END AS authorized,
    CASE WHEN event_id IS NOT NULL
        THEN row_number() OVER (PARTITION BY npi_number ORDER BY event_ts NULLS LAST, event_id, visitor_id) END AS step_no,
    event_id, session_id, event_ts, url, site_category, disease_category, pharma_firm
FROM found
