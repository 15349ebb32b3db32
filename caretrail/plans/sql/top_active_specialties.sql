SELECT list_name, (row_number() OVER (PARTITION BY list_name ORDER BY count(*) DESC, primary_specialty))::INTEGER AS place,
    primary_specialty, count(*) AS active_visitors
FROM list_members SEMI JOIN load_clean_events USING (dg_id)
WHERE primary_specialty IS NOT NULL GROUP BY list_name, primary_specialty
QUALIFY place <= 10
