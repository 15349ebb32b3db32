SELECT *,
    CASE WHEN suspected_bot = 'Y' OR count(npi_number) OVER (PARTITION BY npi_number) > 1 THEN 1 ELSE 0 END AS "exclude"
FROM visitors
