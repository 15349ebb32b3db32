WITH spellings AS (
    SELECT url FROM web_events
    UNION SELECT url FROM url_categories
    UNION SELECT site FROM catalog_delivery
    UNION SELECT site_domain FROM unknown_traffic
), bare AS (
    SELECT url, replace(replace(replace(lower(url), 'http://', ''), 'https://', ''), 'www.', '') AS bare_url
    FROM spellings
), cleaned AS (
    SELECT url, nullif(regexp_replace(regexp_replace(bare_url, '/$', ''), '^[\t-\r ]+|[\t-\r ]+$', '', 'g'), '') AS clean_url
    FROM bare
), stemmed AS (
    SELECT *, regexp_replace(split_part(clean_url, '.', 1), '[\t-\r ]+$', '') AS stem FROM cleaned
)
SELECT url, clean_url,
    CASE WHEN clean_url IS NULL THEN NULL
        WHEN NOT list_contains(regexp_split_to_array(clean_url, '[^a-z]'), 'hcp') THEN stem
        WHEN contains(clean_url, 'zuvrelix') THEN 'zuvrelix/hcp'
        WHEN contains(clean_url, 'qorvantyl') THEN 'qorvantyl/hcp'
        ELSE stem || '/hcp' END AS root
FROM stemmed
