SELECT root, dt, sum(sessions)::BIGINT AS unk_sessions
FROM checked_unknown_traffic WHERE root IS NOT NULL AND dt IS NOT NULL GROUP BY ALL
