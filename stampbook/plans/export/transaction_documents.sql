SELECT transaction_id, member AS "user", gateway, points, products
FROM nested_purchases
JOIN purchases USING (transaction_id)
WHERE partition_dt = DATE '2024-10-05'
