SELECT s.url_category_id, s.url, s.disease_category, count(*) AS peer_sites,
    sum(p.authorized_visits)::BIGINT AS peer_authorized_visits, sum(p.total_visits)::BIGINT AS peer_total_visits,
    sum(p.authorized_visits) / sum(p.total_visits) AS peer_pct_authorized
FROM site_authorized_totals s
JOIN site_authorized_totals p ON p.disease_category = s.disease_category AND p.url_category_id <> s.url_category_id
GROUP BY ALL
