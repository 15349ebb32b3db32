SELECT url_category_id, c.url, k.root, sum(sessions)::BIGINT AS unk_sessions,
    sum(unique_urls)::BIGINT AS unk_unique_urls, sum(pageviews)::BIGINT AS unk_pageviews
FROM url_categories c
LEFT JOIN keys_of_all_urls k ON k.url = c.url
LEFT JOIN checked_unknown_traffic u ON u.root = k.root
GROUP BY ALL
