WITH per_session AS (
    SELECT string_agg(DISTINCT use_case, '+' ORDER BY use_case) AS combination,
        count(DISTINCT use_case)::INTEGER AS number_use_cases, count(*) AS row_count
    FROM labelled_rows WHERE session_id IS NOT NULL GROUP BY session_id
)
SELECT combination, number_use_cases, count(*) AS sessions, sum(row_count)::BIGINT AS page_views,
    count(*) / sum(count(*)) OVER () AS share
FROM per_session GROUP BY combination, number_use_cases
