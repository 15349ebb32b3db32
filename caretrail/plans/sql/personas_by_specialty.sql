SELECT primary_specialty, persona, count(*) AS visitors, sum(total_sessions)::BIGINT AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY primary_specialty) AS share
FROM visitor_personas WHERE primary_specialty IS NOT NULL GROUP BY primary_specialty, persona
