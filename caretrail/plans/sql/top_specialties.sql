SELECT professional_designation,
    (row_number() OVER (PARTITION BY professional_designation ORDER BY count(*) DESC, primary_specialty))::INTEGER AS place,
    primary_specialty, count(*) AS visitors
FROM visitors WHERE professional_designation IS NOT NULL AND primary_specialty IS NOT NULL
GROUP BY professional_designation, primary_specialty
QUALIFY place <= 10
