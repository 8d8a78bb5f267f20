WITH bounds AS (
    SELECT min(transaction_id) AS lowest, max(transaction_id)::HUGEINT + 1 - lowest AS width
    FROM txn
)
SELECT (transaction_id >= (SELECT lowest + width // 3 FROM bounds))::INTEGER
       + (transaction_id >= (SELECT lowest + width * 2 // 3 FROM bounds))::INTEGER AS range_no,
       transaction_id, partition_dt
FROM purchases
