SELECT dg_id, first_date, last_date, active_days, rate AS sessions_per_month, band AS frequency_category
FROM activity_rates JOIN cohort USING (dg_id) WHERE period = 'all'
