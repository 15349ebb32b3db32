SELECT platform, count(*) AS page_views, count(DISTINCT dg_id) AS visitors
FROM attach_devices WHERE platform IS NOT NULL GROUP BY platform
