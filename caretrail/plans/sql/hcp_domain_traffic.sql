SELECT site_domain, root, traffic_date, unqualified, sessions, unique_urls, pageviews
FROM checked_unknown_traffic WHERE contains(lower(site_domain), 'hcp')
