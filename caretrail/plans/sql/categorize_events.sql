SELECT * EXCLUDE (edition, same_url, fits) FROM matched_entries WHERE edition = 'current'
