WITH resume AS (
    SELECT coalesce(max(day), DATE '2024-07-02') AS first_day
    FROM feed_files
    WHERE feed = 'issue' AND name = '0.csv'
),
days AS (
    SELECT unnest(generate_series(first_day, DATE '2024-10-05', INTERVAL 1 DAY))::DATE
               AS export_date
    FROM resume
)
SELECT export_date,
       count(DISTINCT typed.transaction_id // 1000000) AS file_count,
       count(partition_dt) AS record_count,
       count(DISTINCT typed.transaction_id) AS transaction_count,
       coalesce(sum(amount), 0) AS amount
FROM days
LEFT JOIN export_rows ON partition_dt = export_date
GROUP BY export_date
