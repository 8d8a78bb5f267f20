SELECT *, amount / sum(amount) OVER (PARTITION BY partition_dt) AS day_share
FROM (
    SELECT partition_dt, STRIP(form_of_pmt) AS payment_mode, count(*) AS purchases,
           sum(total_txn_value) AS amount
    FROM purchases
    WHERE partition_dt BETWEEN DATE '2024-07-15' AND DATE '2024-10-05' AND total_txn_value >= 30
    GROUP BY ALL
)
