SELECT CASE WHEN number_use_cases = 1 THEN 'single_use_case' ELSE 'multi_use_case' END AS segment,
    count(*) AS visitors, sum(total_sessions) / count(*) AS mean, stddev_samp(total_sessions) AS std,
    min(total_sessions) AS minimum, quantile_cont(total_sessions, 0.25) AS p25,
    quantile_cont(total_sessions, 0.5) AS p50, quantile_cont(total_sessions, 0.75) AS p75, max(total_sessions) AS maximum
FROM use_case_mix GROUP BY ALL
