WITH baskets AS (
    SELECT transaction_id, count(*) AS size, sum(amount) AS amount,
           sum(coalesce(std_pts, 0) + coalesce(bonus_pts, 0)) AS points
    FROM basket_lines
    WHERE transaction_id IS NOT NULL
    GROUP BY transaction_id
),
compared AS (
    SELECT transaction_id, coalesce(size, 0) AS line_count,
           CASE WHEN is_purchase THEN coalesce(total_txn_value, 0) END AS header_amount,
           coalesce(amount, 0) AS line_amount,
           all_points AS header_points, coalesce(points, 0) AS line_points
    FROM transactions
    FULL JOIN baskets USING (transaction_id)
    WHERE is_purchase IS NOT FALSE
)
SELECT transaction_id,
       CASE
           WHEN header_amount IS NULL THEN 'no_header'
           WHEN line_count = 0 THEN 'no_lines'
           WHEN abs(header_amount - line_amount) > 0.005 THEN 'amount'
           WHEN abs(header_points - line_points) > 0.005 THEN 'points'
       END AS problem,
       * EXCLUDE (transaction_id)
FROM compared
WHERE problem IS NOT NULL
