SELECT * FROM all_histograms WHERE series IN ('up_to_20', '21_to_200', 'over_200', 'grad_year', 'urls_per_session')
