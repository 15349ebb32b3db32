WITH per_period AS (
    SELECT dg_id, quarter,
        CASE WHEN 2 * count(*) FILTER (use_case = 'professional_social_media') > count(*) THEN 'butterfly'
            WHEN 2 * count(*) FILTER (use_case = 'pharma_device') >= count(*) THEN 'unicorn'
            WHEN 2 * count(*) FILTER (use_case = 'publications_ed_tools') >= count(*) THEN 'bookworm'
            ELSE 'cat?' END AS persona
    FROM build_sessions WHERE use_case <> 'other' GROUP BY ALL
), moves AS (
    SELECT coalesce(a.persona, 'none') AS persona_q1, coalesce(b.persona, 'none') AS persona_q2
    FROM (SELECT * FROM per_period WHERE quarter = 'q1') a
    FULL JOIN (SELECT * FROM per_period WHERE quarter = 'q2') b USING (dg_id)
)
SELECT persona_q1, persona_q2, count(*) AS visitors, count(*) / sum(count(*)) OVER (PARTITION BY persona_q1) AS share
FROM moves GROUP BY persona_q1, persona_q2
