WITH credited AS (
    SELECT c.dg_id, c.pharma_firm, l.use_case_detailed
    FROM categorize_events c JOIN label_events l USING (event_id, url_category_id)
    WHERE c.pharma_firm IS NOT NULL AND c.session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c.session_id ORDER BY event_id, url_category_id) = 1
), mix AS (
    SELECT dg_id, pharma_firm, count(*) AS sessions,
        count(*) FILTER (use_case_detailed = 'Branded Pharma') AS branded_sessions,
        count(*) FILTER (use_case_detailed = 'Unbranded Pharma') AS unbranded_sessions
    FROM credited WHERE dg_id IN (SELECT dg_id FROM visitors) GROUP BY ALL
)
SELECT mix.*, sessions / (SELECT count(*) FROM credited c WHERE c.dg_id = mix.dg_id) AS share, persona
FROM mix LEFT JOIN visitor_personas USING (dg_id)
