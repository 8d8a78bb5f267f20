WITH bought AS (
    SELECT *
    FROM sited_purchases
    WHERE outlet_id IS NOT NULL AND partition_dt BETWEEN DATE '2024-07-01' AND DATE '2024-10-05'
),
grid AS (
    SELECT outlet_id,
           unnest(generate_series(DATE '2024-07-01', DATE '2024-10-05', INTERVAL 1 DAY))::DATE
               AS partition_dt
    FROM (SELECT DISTINCT outlet_id FROM bought)
)
SELECT outlet_id, partition_dt, count(transaction_id) AS purchases,
       coalesce(sum(total_txn_value), 0) AS amount,
       avg(count(transaction_id)) OVER (series ROWS 6 PRECEDING) AS average_7d,
       lag(count(transaction_id), 7) OVER series AS week_before
FROM grid
LEFT JOIN bought USING (outlet_id, partition_dt)
GROUP BY outlet_id, partition_dt
WINDOW series AS (PARTITION BY outlet_id ORDER BY partition_dt)
