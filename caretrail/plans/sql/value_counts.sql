WITH cells AS (
    SELECT 'visitors.identity_type' AS source_column, identity_type AS cell_value FROM visitors
    UNION ALL SELECT 'visitors.professional_designation', professional_designation FROM visitors
    UNION ALL SELECT 'web_events.fragment', fragment FROM web_events
    UNION ALL SELECT 'unknown_traffic.unqualified', unqualified FROM unknown_traffic
)
SELECT source_column, cell_value, count(*) AS row_count FROM cells WHERE cell_value IS NOT NULL GROUP BY ALL
