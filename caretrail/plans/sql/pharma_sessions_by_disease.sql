WITH views AS (
    SELECT list_name, session_id, coalesce(primary_specialty, '') AS primary_specialty,
        coalesce(disease_category, '') AS disease_category
    FROM categorize_events JOIN list_members USING (dg_id) WHERE site_category = 'Pharma'
)
SELECT list_name, primary_specialty, disease_category, count(DISTINCT session_id) AS sessions
FROM views GROUP BY list_name, disease_category, ROLLUP (primary_specialty)
