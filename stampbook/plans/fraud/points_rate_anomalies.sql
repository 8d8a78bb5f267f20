SELECT transaction_id, partner_id, total_txn_value, std_points_value,
       std_points_value / total_txn_value AS rate,
       quantile_disc(rate, 0.5) OVER (PARTITION BY partner_id) AS usual_rate
FROM sited_purchases
WHERE partner_id IS NOT NULL AND std_points_value IS NOT NULL AND total_txn_value >= 10
QUALIFY usual_rate > 0 AND rate > 4 * usual_rate
