SELECT transaction_date::DATE AS business_day, terminal AS terminal_id, count(*) AS purchases,
       sum(coalesce(total_txn_value, 0)) AS amount, max(partition_dt) AS last_loaded
FROM purchases
WHERE transaction_date IS NOT NULL AND partition_dt <= DATE '2024-10-05'
GROUP BY ALL
