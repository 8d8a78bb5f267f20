SELECT card AS card_no, count(*) AS purchases, sum(coalesce(total_txn_value, 0)) AS amount,
       max(partition_dt) AS last_day, DATE '2024-10-05' AS as_of
FROM purchases
WHERE card IS NOT NULL AND partition_dt BETWEEN DATE '2024-09-29' AND DATE '2024-10-05'
GROUP BY card
