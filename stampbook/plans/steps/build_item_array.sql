SELECT transaction_id, list(item ORDER BY item) AS items
FROM line_items
LEFT JOIN group_lookup USING (group_code)
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
