SELECT dg_id, primary_specialty, pharma, publications, social, persona, ternary_x, ternary_y,
    (pubs_pct - pharma_pct) / sqrt(2) AS pharma_pct_rot,
    social_pct * sin(atan(sqrt(2))) - (pharma_pct + pubs_pct) * cos(atan(sqrt(2))) / sqrt(2) + 0.408248 AS pubs_pct_rot,
    (pharma_pct + pubs_pct) * sin(atan(sqrt(2))) / sqrt(2) + social_pct * cos(atan(sqrt(2))) - 0.57735 AS social_pct_rot
FROM visitor_personas
