SELECT partner_id, date_trunc('hour', transaction_date) AS hour_start, count(*) AS purchases,
       sum(coalesce(total_txn_value, 0)) AS amount, sum(all_points) AS points
FROM sited_purchases
WHERE transaction_date IS NOT NULL
GROUP BY ALL
