SELECT dg_id, count(DISTINCT session_id) AS sessions,
    CASE WHEN sessions <= 20 THEN 'up_to_20' WHEN sessions <= 200 THEN '21_to_200' ELSE 'over_200' END AS band
FROM web_events WHERE dg_id IS NOT NULL GROUP BY dg_id
