WITH per_event AS (
    SELECT event_id, dg_id, root, count(*) AS copies
    FROM categorize_events JOIN keys_of_all_urls USING (url) WHERE root IS NOT NULL GROUP BY ALL
)
SELECT root, (SELECT count(*) FROM catalog_entries c WHERE c.root = e.root AND edition = 'current') AS entries,
    (SELECT CASE count(*) WHEN 0 THEN 'unlisted' WHEN 1 THEN 'single' ELSE 'shared' END
        FROM catalog_entries c WHERE c.root = e.root AND edition = 'current') AS status,
    count(*) AS page_views, count(DISTINCT dg_id) AS visitors,
    count(*) FILTER (copies > 1) AS ambiguous_views, (sum(copies) - count(*))::BIGINT AS extra_rows
FROM per_event e GROUP BY root
