SELECT transaction_id, partition_dt, card AS card_no, total_txn_value, products
FROM purchases
JOIN nested_purchases USING (transaction_id)
