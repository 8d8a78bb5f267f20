SELECT transaction_id, date_trunc('day', transaction_date)::TIMESTAMP AS day_start,
       day_start = partition_dt AS loaded_same_day
FROM transactions
