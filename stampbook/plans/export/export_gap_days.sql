WITH days AS (
    SELECT moment::DATE AS export_date,
           (SELECT count(*) FROM purchases WHERE partition_dt = moment) AS bought
    FROM generate_series(DATE '2024-07-02', DATE '2024-10-05', INTERVAL 1 DAY) calendar(moment)
)
SELECT export_date, bought AS purchases, count(name) AS file_count,
       coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes,
       CASE
           WHEN bool_or(name = '0.csv') THEN 'complete'
           WHEN count(name) > 0 THEN 'unfinished'
           WHEN bought > 0 THEN 'missing'
           ELSE 'empty'
       END AS status
FROM days
LEFT JOIN feed_files ON day = export_date AND feed = 'issue' AND regexp_full_match(name, '\d+\.csv')
GROUP BY export_date, bought
