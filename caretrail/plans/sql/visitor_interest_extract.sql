WITH cells AS (
    SELECT dg_id, session_id, unnest(['site', 'disease']) AS kind, unnest([site_category, disease_category]) AS cell
    FROM categorize_events
), favourites AS (
    SELECT dg_id, kind, cell FROM cells WHERE cell IS NOT NULL GROUP BY dg_id, kind, cell
    QUALIFY row_number() OVER (PARTITION BY dg_id, kind ORDER BY count(DISTINCT session_id) DESC, cell) = 1
)
SELECT dg_id, npi_number, primary_specialty, sessions_per_month, frequency_category,
    u.urls_per_session AS pages_per_session, d.cell AS disease_category, s.cell AS site_category
FROM cohort JOIN visit_frequency USING (dg_id) JOIN urls_per_session u USING (dg_id)
JOIN favourites d USING (dg_id) JOIN favourites s USING (dg_id)
WHERE d.kind = 'disease' AND s.kind = 'site'
