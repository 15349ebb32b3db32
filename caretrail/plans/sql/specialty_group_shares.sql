SELECT dg_id,
    CASE WHEN primary_specialty IN ('Internal Medicine (IM)', 'Family Medicine (FM)', 'Family Medicine', 'Pediatrics (PD)',
            'Obstetrics & Gynecology (OBG)', 'Emergency Medicine (EM)', 'General Practice (GP)') THEN 'pcp'
        WHEN primary_specialty IN ('Psychiatry (P)', 'Cardiovascular Disease (CD)', 'Dermatology (D)',
            'Endocrinology, Diabetes, Metabolism (END)', 'Neurology (N)', 'Anesthesiology (AN)',
            'General Surgery (GS)') THEN 'specialist'
        WHEN primary_specialty IN ('Hematology/Oncology (HO)', 'Medical Oncology (ON)') THEN 'oncology'
        END AS specialty_group,
    pharma_pct, pubs_pct, social_pct
FROM visitor_personas WHERE specialty_group IS NOT NULL
