SELECT moment::DATE AS run_day, run_day - 1 AS previous_day, run_day + 1 AS next_day,
       strftime(moment, '%Y-%m-%d') AS iso_text,
       strftime(moment, 'year=%Y/month=%-m/day=%-d') AS folder_text,
       (SELECT count(*) FROM txn WHERE partition_dt = moment) AS row_count
FROM generate_series(DATE '2024-07-02', DATE '2024-10-10', INTERVAL 1 DAY) calendar(moment)
