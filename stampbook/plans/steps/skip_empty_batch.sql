SELECT partition_dt, max(batch) OVER (PARTITION BY partition_dt) - batch AS batch_no, purchases,
       coalesce(batch - 1 - lag(batch) OVER (PARTITION BY partition_dt ORDER BY batch), 0)
           AS skipped_before
FROM (
    SELECT partition_dt, transaction_id // 1000000 AS batch, count(*) AS purchases
    FROM purchases
    GROUP BY ALL
)
