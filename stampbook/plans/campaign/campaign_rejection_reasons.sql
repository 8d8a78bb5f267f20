WITH tested AS (
    SELECT t.transaction_id, t.card, t.partition_dt,
           max(CASE
               WHEN NOT t.is_purchase THEN 1
               WHEN t.card IS NULL THEN 2
               WHEN h.card IS NULL THEN 3
               WHEN a.card_id IS NULL THEN 4
               WHEN (transaction_date >= TIMESTAMP '2024-07-22') IS NOT TRUE THEN 5
               WHEN (created_at >= TIMESTAMP '2024-07-22') IS NOT TRUE THEN 6
               WHEN transaction_date::DATE - created_at::DATE NOT BETWEEN -2 AND 30 THEN 7
               WHEN (transaction_date::DATE - assign_date BETWEEN -2 AND 30) IS NOT TRUE THEN 8
               WHEN (total_txn_value >= 30) IS NOT TRUE THEN 9
               ELSE 10
           END) AS furthest
    FROM transactions t
    LEFT JOIN holders h ON h.card = t.card
    LEFT JOIN app_members a ON a.card_id = t.card
    WHERE t.partition_dt BETWEEN DATE '2024-07-15' AND DATE '2024-10-05'
    GROUP BY ALL
)
SELECT transaction_id, card AS card_no, partition_dt,
       CASE
           WHEN transaction_id = min(transaction_id) FILTER (furthest = 10) OVER (PARTITION BY card)
           THEN 'first'
           ELSE ['type', 'card_number', 'unknown_card', 'no_app', 'before_campaign', 'old_member',
                 'signup_window', 'card_window', 'amount', 'repeat'][furthest]
       END AS outcome
FROM tested
