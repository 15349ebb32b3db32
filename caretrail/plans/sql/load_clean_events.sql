SELECT e.* FROM web_events e
WHERE event_ts IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM visitors v WHERE v.dg_id = e.dg_id AND v.suspected_bot = 'Y')
