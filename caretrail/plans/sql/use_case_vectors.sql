SELECT dg_id, total_sessions, [other, pharma, social, publications]::DOUBLE[] AS features
FROM use_case_mix WHERE total_sessions >= 5
