WITH delays AS (
    SELECT *,
           100 * count(delay) OVER (PARTITION BY partition_dt ORDER BY delay)
               >= 99 * count(delay) OVER (PARTITION BY partition_dt) AS covers_most
    FROM (SELECT *, (partition_dt - transaction_date::DATE)::INTEGER AS delay FROM transactions)
)
SELECT partition_dt,
       (SELECT count(*) FROM txn WHERE txn.partition_dt = delays.partition_dt) AS row_count,
       count(*) AS transactions,
       count(*) FILTER (delay > 0) AS late,
       count(*) FILTER (delay < 0) AS ahead,
       count(*) FILTER (delay IS NULL) AS undated,
       max(delay) AS max_delay,
       min(delay) FILTER (covers_most) AS p99_delay,
       count(*) FILTER (card IS NULL) AS bad_card,
       count(*) FILTER (total_txn_value IS NULL) AS no_amount
FROM delays
GROUP BY partition_dt
