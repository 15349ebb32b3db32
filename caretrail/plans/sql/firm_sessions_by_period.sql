SELECT pharma_firm,
    coalesce(sum(session_count) FILTER (dt < '2017-05-01'), 0)::BIGINT AS q1_session_count,
    coalesce(sum(session_count) FILTER (dt >= '2017-05-01'), 0)::BIGINT AS q2_session_count
FROM firm_sessions_daily WHERE dt <= '2017-07-31' GROUP BY pharma_firm
