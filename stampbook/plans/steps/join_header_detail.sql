SELECT *
FROM (SELECT transaction_id, partition_dt FROM purchases)
LEFT JOIN txn_detail USING (transaction_id)
