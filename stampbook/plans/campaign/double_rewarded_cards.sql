WITH days AS (
    SELECT card, partition_dt, min(transaction_id) AS lowest FROM qualifying GROUP BY ALL
)
SELECT card AS card_no, count(*) AS deliveries,
       min(partition_dt) AS first_day, max(partition_dt) AS last_day,
       max(lowest) AS first_transaction_id, min(lowest) AS last_transaction_id
FROM days d
WHERE NOT EXISTS (
    SELECT 1 FROM days e
    WHERE e.card = d.card AND e.partition_dt < d.partition_dt AND e.lowest < d.lowest
)
GROUP BY card
HAVING count(*) > 1
