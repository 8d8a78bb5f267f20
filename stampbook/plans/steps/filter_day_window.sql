SELECT transaction_id, card AS card_no, partition_dt, transaction_date, total_txn_value,
       min(signup_days) AS day_diff
FROM qualifying
GROUP BY ALL
