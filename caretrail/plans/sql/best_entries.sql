SELECT *, (count(url_category_id) OVER (PARTITION BY edition, event_id))::INTEGER AS entry_count
FROM matched_entries
QUALIFY row_number() OVER (PARTITION BY edition, event_id ORDER BY same_url DESC, url_category_id) = 1
