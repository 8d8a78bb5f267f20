SELECT card AS card_no, partner_id, transaction_id, partition_dt, total_txn_value,
       signup_days AS day_diff
FROM qualifying q
JOIN sites s ON s.terminal = q.terminal AND s.snapshot_date = DATE '2024-10-05'
QUALIFY row_number() OVER (PARTITION BY card, partner_id ORDER BY transaction_id, signup_days) = 1
