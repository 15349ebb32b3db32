SELECT event_id, dg_id, session_id, event_ts, machine_fingerprint, platform, mobile
FROM load_clean_events JOIN devices USING (machine_fingerprint)
