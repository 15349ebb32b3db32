SELECT min(event_ts)::DATE AS first_date, max(event_ts)::DATE AS last_date, first_date + 90 AS day_90
FROM load_clean_events
