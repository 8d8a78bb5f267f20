SELECT transaction_id, transaction_date, partition_dt,
       (partition_dt - transaction_date::DATE)::INTEGER AS delay_days
FROM transactions
