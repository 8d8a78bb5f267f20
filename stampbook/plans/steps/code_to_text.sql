SELECT group_code, count(*) AS line_count, coalesce(CODE(group_code)::VARCHAR, '') AS category_code
FROM txn_detail
GROUP BY group_code
