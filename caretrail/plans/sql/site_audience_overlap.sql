WITH seen AS (
    SELECT DISTINCT url_category_id, npi_number
    FROM categorize_events_single JOIN web_events USING (event_id) JOIN visitors USING (dg_id)
    WHERE url_category_id IS NOT NULL AND npi_number IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY url_category_id) AS audience FROM seen JOIN url_categories USING (url_category_id)
), pairs AS (
    SELECT a.url_category_id, a.url, b.url_category_id AS other_url_category_id, b.url AS other_url,
        b.site_category AS other_site_category, b.pharma_firm AS other_pharma_firm, a.audience,
        b.audience AS other_audience, count(*) AS shared_npis
    FROM sized a JOIN sized b ON a.npi_number = b.npi_number AND a.url_category_id <> b.url_category_id
    WHERE a.site_category = 'Pharma' GROUP BY ALL
)
SELECT *, shared_npis / audience AS pct_shared,
    shared_npis / audience * (SELECT count(DISTINCT npi_number) FROM seen) / other_audience AS lift
FROM pairs
