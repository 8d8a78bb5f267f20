SELECT card AS card_no, transaction_id, partition_dt, transaction_date, total_txn_value
FROM qualifying
QUALIFY row_number() OVER (PARTITION BY card ORDER BY transaction_id) = 1
