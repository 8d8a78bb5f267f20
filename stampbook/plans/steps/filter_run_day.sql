SELECT transaction_id, card AS card_no, partition_dt, transaction_date, total_txn_value,
       signup_days AS day_diff
FROM qualifying
QUALIFY row_number() OVER (PARTITION BY card ORDER BY transaction_id, signup_days) = 1
    AND partition_dt = DATE '2024-10-05'
