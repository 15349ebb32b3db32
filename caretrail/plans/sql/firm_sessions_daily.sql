WITH credited AS (
    SELECT * FROM categorize_events WHERE pharma_firm IS NOT NULL AND session_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY event_id, url_category_id) = 1
)
SELECT pharma_firm, event_ts::DATE AS dt, count(*) AS session_count FROM credited GROUP BY ALL
