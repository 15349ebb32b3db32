SELECT * FROM all_histograms WHERE series = 'pct_authorized'
