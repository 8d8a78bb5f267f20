SELECT CASE grouping(month, partner_id, outlet_id)
           WHEN 0 THEN 'outlet' WHEN 1 THEN 'partner' WHEN 3 THEN 'month' ELSE 'total'
       END AS level,
       month, partner_id, outlet_id, count(*) AS purchases, count(DISTINCT card) AS cards,
       sum(coalesce(total_txn_value, 0)) AS amount,
       sum(coalesce(std_points_value, 0)) AS standard_points,
       sum(coalesce(bonus_points_value, 0)) AS bonus_points
FROM (SELECT *, date_trunc('month', partition_dt)::DATE AS month FROM sited_purchases)
GROUP BY ROLLUP (month, partner_id, outlet_id)
HAVING count(*) > 0
