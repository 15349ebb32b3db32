WITH points AS (
    SELECT band AS series, 20 AS bins, sessions::DOUBLE AS x FROM sessions_per_visitor
    UNION ALL SELECT 'grad_year', 67, grad_year FROM visitors WHERE grad_year > 1950
    UNION ALL SELECT 'urls_per_session', 10, u.urls_per_session FROM urls_per_session u
    UNION ALL SELECT 'at_least_5_sessions', 20, total_sessions FROM use_case_mix WHERE total_sessions >= 5
    UNION ALL SELECT '10_to_100_sessions', 20, total_sessions FROM use_case_mix WHERE total_sessions BETWEEN 10 AND 100
    UNION ALL SELECT 'pct_authorized', 10, pct_authorized FROM authorized_share_monthly WHERE pct_authorized IS NOT NULL
), ranges AS (
    SELECT series, bins, min(x) - 0.5 * (min(x) = max(x))::INTEGER AS lo, max(x) + 0.5 * (min(x) = max(x))::INTEGER AS hi
    FROM points GROUP BY series, bins
), placed AS (
    SELECT series, x, CASE WHEN x = hi THEN bins - 1 ELSE floor((x - lo) * bins / (hi - lo)) END AS bin_no
    FROM points JOIN ranges USING (series, bins)
), grid AS (
    SELECT series, unnest(range(bins))::INTEGER AS bin_no, lo, (hi - lo) / bins AS width FROM ranges
)
SELECT g.series, g.bin_no, lo + g.bin_no * width AS bin_low, lo + g.bin_no * width + width AS bin_high,
    count(x) AS row_count
FROM grid g LEFT JOIN placed p ON p.series = g.series AND p.bin_no = g.bin_no
GROUP BY ALL
