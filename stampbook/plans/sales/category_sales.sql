SELECT date_trunc('week', partition_dt)::DATE AS week, category, sub_category,
       count(*) AS line_count, count(DISTINCT transaction_id) AS baskets,
       sum(coalesce(qty, 0)) AS quantity, sum(coalesce(amount, 0)) AS amount,
       sum(coalesce(std_pts, 0) + coalesce(bonus_pts, 0)) AS points
FROM purchases
JOIN basket_lines USING (transaction_id)
LEFT JOIN group_labels USING (group_code)
GROUP BY ALL
