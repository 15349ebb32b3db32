SELECT list_name, platform, count(*) AS page_views, count(DISTINCT dg_id) AS visitors
FROM attach_devices JOIN list_members USING (dg_id) WHERE platform IS NOT NULL GROUP BY ALL
