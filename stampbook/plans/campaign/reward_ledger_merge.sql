SELECT card AS card_no, partition_dt AS rewarded_on, transaction_id, total_txn_value
FROM qualifying
QUALIFY row_number() OVER (PARTITION BY card ORDER BY partition_dt, transaction_id) = 1
