WITH reached AS (
    SELECT category_url AS url, primary_specialty_group, month(event_ts)::INTEGER AS month,
        count(DISTINCT npi_number) AS npi_numbers
    FROM pharma_rows GROUP BY category_url, primary_specialty_group, ROLLUP (month(event_ts))
)
SELECT url_category_id, url, site_category, site_sub_category, disease_category, disease, sub_disease, pharma_firm,
    primary_specialty_group, practitioner_type, month, npi_numbers, total_tagged, total_universe,
    npi_numbers / nullif(total_tagged, 0) AS pct_of_tagged, npi_numbers / nullif(total_universe, 0) AS pct_of_universe
FROM reached JOIN url_categories USING (url) JOIN universe_coverage USING (primary_specialty_group)
