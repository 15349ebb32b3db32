WITH dated AS (
    SELECT dg_id, event_ts::DATE AS dt,
        unnest(['all', CASE WHEN event_ts < '2017-05-01' THEN 'q1' WHEN event_ts < '2017-08-01' THEN 'q2' END,
            strftime(event_ts, '%Y-%m')]) AS period
    FROM load_clean_events
), rates AS (
    SELECT dg_id, period, min(dt) AS first_date, max(dt) AS last_date, count(DISTINCT dt) AS active_days,
        greatest((SELECT max(dt) FROM dated) - min(dt), 1) AS span
    FROM dated GROUP BY dg_id, period
)
SELECT *, CASE WHEN contains(period, '-') THEN active_days ELSE 30 * active_days / span END AS rate,
    CASE WHEN rate < 1 THEN 'Less than 1 visit a month' WHEN rate <= 10 THEN '1-10 times per month'
        ELSE 'More than 10x per month' END AS band
FROM rates
