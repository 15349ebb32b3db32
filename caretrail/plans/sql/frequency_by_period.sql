SELECT dg_id, frequency_category_q1, frequency_category_q2 FROM visitor_measures JOIN cohort USING (dg_id)
