SELECT DISTINCT transaction_id, card AS card_no, partition_dt, transaction_date, total_txn_value
FROM purchases
JOIN app_members ON card_id = card
WHERE total_txn_value >= 30
  AND transaction_date >= TIMESTAMP '2024-07-22'
  AND created_at >= TIMESTAMP '2024-07-22'
