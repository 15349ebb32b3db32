SELECT practitioner_type, primary_specialty_group, sum(total_tagged)::BIGINT AS total_tagged,
    sum(total_universe)::BIGINT AS total_universe, sum(total_tagged) / nullif(sum(total_universe), 0) AS pct_tagged,
    (SELECT sum(t.total_tagged) / nullif(sum(t.total_universe), 0)
        FROM specialty_universe t WHERE t.practitioner_type = u.practitioner_type) AS type_pct_tagged
FROM specialty_universe u WHERE practitioner_type IS NOT NULL AND primary_specialty_group IS NOT NULL
GROUP BY practitioner_type, primary_specialty_group
