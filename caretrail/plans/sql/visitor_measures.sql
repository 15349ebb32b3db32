SELECT dg_id, max(rate) FILTER (period = 'all') AS sessions_per_month, max(d.urls_per_session) AS urls_per_session,
    max(band) FILTER (period = 'all') AS frequency_category,
    max(band) FILTER (period = 'q1') AS frequency_category_q1,
    max(band) FILTER (period = 'q2') AS frequency_category_q2,
    coalesce(max(band) FILTER (period = '2017-02'), 'Less than 1 visit a month') AS frequency_category_february,
    coalesce(max(band) FILTER (period = '2017-03'), 'Less than 1 visit a month') AS frequency_category_march,
    coalesce(max(band) FILTER (period = '2017-04'), 'Less than 1 visit a month') AS frequency_category_april,
    coalesce(max(band) FILTER (period = '2017-05'), 'Less than 1 visit a month') AS frequency_category_may,
    coalesce(max(band) FILTER (period = '2017-06'), 'Less than 1 visit a month') AS frequency_category_june,
    coalesce(max(band) FILTER (period = '2017-07'), 'Less than 1 visit a month') AS frequency_category_july,
    coalesce(max(band) FILTER (period = '2017-08'), 'Less than 1 visit a month') AS frequency_category_august
FROM activity_rates LEFT JOIN session_depths d USING (dg_id)
GROUP BY dg_id
