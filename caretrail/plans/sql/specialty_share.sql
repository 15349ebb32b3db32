SELECT primary_specialty, count(npi_number) AS npi_count,
    count(npi_number) / nullif(sum(count(npi_number)) OVER (), 0) AS pct
FROM visitors WHERE primary_specialty IS NOT NULL GROUP BY primary_specialty
