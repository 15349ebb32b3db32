SELECT u.*, root,
    CASE WHEN regexp_full_match(traffic_date, '\d{4}-\d\d-\d\d') AND traffic_date NOT LIKE '0000%'
        THEN try_cast(traffic_date AS DATE) END AS dt
FROM unknown_traffic u LEFT JOIN keys_of_all_urls k ON k.url = u.site_domain
