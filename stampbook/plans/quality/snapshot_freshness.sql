WITH counts AS (
    SELECT 'participants' AS source_table, snapshot_date, count(*) AS n
    FROM participants GROUP BY ALL
    UNION ALL SELECT 'terminals', snapshot_date, count(*) FROM terminals GROUP BY ALL
    UNION ALL SELECT 'outlets', snapshot_date, count(*) FROM outlets GROUP BY ALL
    UNION ALL SELECT 'product_groups', snapshot_date, count(*) FROM product_groups GROUP BY ALL
    UNION ALL SELECT 'contacts', snapshot_date, count(*) FROM contacts GROUP BY ALL
),
expected AS (
    SELECT unnest(['participants', 'terminals', 'outlets', 'product_groups', 'contacts']) AS name,
           moment::DATE AS day
    FROM generate_series(DATE '2024-10-01', DATE '2024-10-07', INTERVAL 1 DAY) calendar(moment)
)
SELECT name AS source_table, day AS snapshot_date,
       coalesce(max(n) FILTER (c.snapshot_date = day), 0) AS row_count,
       row_count = 0 AS missing,
       max(c.snapshot_date) FILTER (c.snapshot_date < day) AS previous_date,
       arg_max(n, c.snapshot_date) FILTER (c.snapshot_date < day) AS previous_count
FROM expected
LEFT JOIN counts c ON c.source_table = name
GROUP BY name, day
