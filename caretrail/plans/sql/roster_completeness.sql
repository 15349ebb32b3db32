WITH cells AS (
    SELECT professional_designation,
        unnest(['npi_number', 'primary_specialty', 'primary_specialty_group', 'birth_year', 'grad_year', 'gender',
            'suspected_bot']) AS column_name,
        unnest([npi_number::VARCHAR, primary_specialty, primary_specialty_group, birth_year::VARCHAR,
            grad_year::VARCHAR, gender, suspected_bot]) AS cell
    FROM visitors WHERE professional_designation IS NOT NULL
)
SELECT professional_designation, column_name, count(*) AS visitors, count(cell) AS filled,
    count(cell) / count(*) AS pct_filled
FROM cells GROUP BY ALL
