SELECT feeds.feed, coalesce(max(day), DATE '2024-07-02') AS resume_date,
       max(day) IS NULL AS is_default, count(DISTINCT day) AS completed_days
FROM unnest(['issue', 'redeem', 'expire']) feeds(feed)
LEFT JOIN feed_files f ON f.feed = feeds.feed AND f.name = '0.csv'
GROUP BY feeds.feed
