SELECT card AS card_no, count(*) AS purchases,
       avg(greatest(coalesce(total_txn_value, 0), 0)) AS mean_amount,
       avg((STRIP(tx_type_code) = '4')::INTEGER) AS online_share,
       (DATE '2024-10-05' - max(partition_dt))::INTEGER AS recency_days
FROM purchases
WHERE card IS NOT NULL AND partition_dt <= DATE '2024-10-05'
GROUP BY card
