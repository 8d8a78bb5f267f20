SELECT transaction_id, card AS card_no, total_txn_value, transaction_date,
       assign_date AS registration_date, signup_days AS day_diff, mobile, name,
       q.partition_dt::VARCHAR AS partition_dt
FROM generate_series(DATE '2024-07-15', DATE '2024-10-05', INTERVAL 1 DAY) runs(run_day)
JOIN qualifying q ON q.partition_dt <= run_day
QUALIFY q.partition_dt = run_day AND row_number() OVER (
    PARTITION BY run_day, card
    ORDER BY transaction_id, assign_date, signup_days, mobile NULLS LAST, name NULLS LAST
) = 1
