SELECT dg_id, COLUMNS('^frequency_category_[a-z]+$') FROM visitor_measures JOIN cohort USING (dg_id)
