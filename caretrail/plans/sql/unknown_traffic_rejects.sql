SELECT site_domain, traffic_date, CASE WHEN root IS NULL THEN 'invalid domain' ELSE 'invalid date' END AS reason,
    count(*) AS row_count, sum(sessions)::BIGINT AS sessions
FROM checked_unknown_traffic WHERE root IS NULL OR dt IS NULL GROUP BY ALL
