SELECT transaction_id, card AS card_no, total_txn_value, transaction_date,
       assign_date AS registration_date, signup_days AS day_diff, mobile, name,
       q.partition_dt::VARCHAR AS partition_dt
FROM qualifying q
QUALIFY q.partition_dt = DATE '2024-10-05' AND row_number() OVER (
    PARTITION BY card
    ORDER BY transaction_id, assign_date, signup_days, mobile NULLS LAST, name NULLS LAST
) = 1
