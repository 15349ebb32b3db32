SELECT * FROM all_histograms WHERE series IN ('at_least_5_sessions', '10_to_100_sessions')
