SELECT transaction_id,
       list(productCode ORDER BY productCode, quantity, amount) AS productCode,
       list(quantity ORDER BY productCode, quantity, amount) AS quantity,
       list(amount ORDER BY productCode, quantity, amount) AS amount
FROM (SELECT transaction_id, item.* FROM line_items)
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
