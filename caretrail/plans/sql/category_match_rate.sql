SELECT count(DISTINCT event_id) AS clean_events, count(*) AS categorised_rows, count(site_category) AS matched_rows,
    count(site_category) / nullif(count(*), 0) AS match_rate
FROM categorize_events
