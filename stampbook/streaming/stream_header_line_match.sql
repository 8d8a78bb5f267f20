SELECT p.transaction_id, partition_dt, total_txn_value, count(l.transaction_id) AS line_count,
       sum(coalesce(l.amount, 0)) AS line_amount
FROM purchases p
LEFT JOIN basket_lines l ON l.transaction_id = p.transaction_id
GROUP BY ALL
