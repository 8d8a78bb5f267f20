WITH gaps AS (
    SELECT *,
           transaction_date > lag(transaction_date) OVER in_order + INTERVAL 30 MINUTE AS after_gap
    FROM purchases
    WHERE card IS NOT NULL AND transaction_date IS NOT NULL
    WINDOW in_order AS (PARTITION BY card ORDER BY transaction_date)
),
numbered AS (
    SELECT *,
           count(*) FILTER (after_gap) OVER (PARTITION BY card ORDER BY transaction_date) AS visit
    FROM gaps
)
SELECT card AS card_no, min(transaction_date) AS started_at, max(transaction_date) AS ended_at,
       count(*) AS purchases, sum(coalesce(total_txn_value, 0)) AS amount
FROM numbered
GROUP BY card, visit
