WITH numbered AS (
    SELECT typed.transaction_id AS id, max(id // 1000000) OVER () - id // 1000000 AS batch_no
    FROM export_rows
    WHERE partition_dt = DATE '2024-10-05'
)
SELECT 'txn/type=issue/year=2024/month=10/day=5/' || batch_no || '.csv' AS object_key, batch_no,
       count(*) AS record_count, min(id) AS min_transaction_id, max(id) AS max_transaction_id
FROM numbered
GROUP BY batch_no
