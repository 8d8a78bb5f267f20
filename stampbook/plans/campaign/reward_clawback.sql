SELECT p.card AS card_no, p.partition_dt AS rewarded_on, transaction_id, total_txn_value,
       count(*) AS reversals, min(r.partition_dt) AS reversed_on, sum(r.amount) AS reversed_amount,
       round(total_txn_value - reversed_amount, 2) AS net_amount, net_amount < 30 AS withdraw
FROM (
    FROM qualifying
    QUALIFY row_number() OVER (PARTITION BY card ORDER BY partition_dt, transaction_id) = 1
) p
JOIN reversals r ON purchase_id = transaction_id AND r.partition_dt <= DATE '2024-10-05'
GROUP BY 1, 2, 3, 4
