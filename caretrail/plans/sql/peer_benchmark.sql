WITH categories AS (
    SELECT s.pharma_id, s.url_category_id, s.disease, s.disease_category AS name,
        sum(p.authorized_visits) AS authorized, sum(p.total_visits) AS total, count(*) AS number_of_sites
    FROM site_authorized_totals s JOIN site_authorized_totals p ON p.disease_category = s.disease_category
    GROUP BY ALL HAVING count(*) >= 3
), pieces AS (
    SELECT pharma_id, url_category_id, generate_subscripts(string_split(disease, ','), 1) AS place,
        regexp_replace(lower(unnest(string_split(disease, ','))), '^[\t-\r ]+|[\t-\r ]+$', '', 'g') AS name
    FROM categories
), pools AS (
    SELECT pharma_id, url_category_id, 'main pharma site' AS level, url AS name, authorized_visits AS authorized,
        total_visits AS total, NULL::BIGINT AS number_of_sites
    FROM site_authorized_totals
    UNION ALL
    SELECT pharma_id, url_category_id, 'disease category', name, authorized, total, number_of_sites FROM categories
    UNION ALL
    SELECT s.pharma_id, s.url_category_id, 'disease', name, sum(p.authorized_visits), sum(p.total_visits), count(*)
    FROM pieces s JOIN site_authorized_totals p ON contains(lower(p.disease), name)
    WHERE name <> '' GROUP BY s.pharma_id, s.url_category_id, place, name HAVING count(*) >= 3
)
SELECT pharma_id, url_category_id, level, name,
    (10000 * authorized // total + (2 * (10000 * authorized % total) >= total)::INTEGER) / 100 AS pct_authorized,
    number_of_sites
FROM pools
