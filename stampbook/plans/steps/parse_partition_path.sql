SELECT 'txn/type=' || feed || '/' AS root, day, name AS file_name, size_bytes
FROM feed_files
WHERE feed IN ('issue', 'redeem', 'expire') AND regexp_full_match(name, '\d+\.csv')
