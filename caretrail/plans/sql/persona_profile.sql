SELECT persona, count(*) AS visitors, min(pharma_pct) AS min_pharma_pct, min(pubs_pct) AS min_pubs_pct,
    min(social_pct) AS min_social_pct
FROM visitor_personas GROUP BY persona
