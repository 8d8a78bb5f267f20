-- The run day's product groups that have a numeric code.
SELECT TRUNCATED(g.group_code) AS group_code, category, sub_category, product_type
FROM product_groups g
WHERE snapshot_date = DATE '2024-10-05' AND TRUNCATED(g.group_code) IS NOT NULL
