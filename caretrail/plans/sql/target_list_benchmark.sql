WITH cells AS (
    SELECT list_name, unnest(['has_event', 'frequency_category', 'persona', 'primary_specialty_group']) AS dimension,
        unnest([has_event::VARCHAR, frequency_category, persona, primary_specialty_group]) AS group_value
    FROM audience_summaries
), shares AS (
    SELECT list_name, dimension, group_value, count(*) AS members,
        count(*) / sum(count(*)) OVER (PARTITION BY list_name, dimension) AS share
    FROM cells WHERE group_value IS NOT NULL GROUP BY list_name, dimension, group_value
)
SELECT *,
    (SELECT max(CASE WHEN b.group_value = s.group_value THEN b.share ELSE 0 END)
        FROM shares b WHERE b.list_name IS NULL AND b.dimension = s.dimension) AS baseline_share
FROM shares s WHERE list_name IS NOT NULL
