WITH cells AS (
    SELECT unnest(['site_category', 'disease_category', 'use_case', 'persona']) AS source_column,
        unnest([site_category, disease_category, use_case, persona]) AS cell_value
    FROM session_extract
)
SELECT source_column, cell_value, count(*) AS row_count FROM cells WHERE cell_value IS NOT NULL GROUP BY ALL
