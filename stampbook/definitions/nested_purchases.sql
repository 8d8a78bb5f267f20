-- Each purchase's user and items: one item per row of the plain joins, with and without copies.
WITH joined AS (
    SELECT t.transaction_id, t.copy_no,
           {'id': coalesce(c.user_id, ''), 'type': coalesce(c.user_type, '')} AS member,
           {'standard': coalesce(t.std_points_value, 0),
            'bonus': coalesce(t.bonus_points_value, 0)} AS points,
           {'amount': coalesce(l.amount, 0),
            'categoryCode': coalesce(l.group_code::VARCHAR, ''),
            'points': {'standard': coalesce(l.std_pts, 0), 'bonus': coalesce(l.bonus_pts, 0)},
            'productCode': coalesce(l.product_code, 0),
            'quantity': coalesce(l.qty, 0)} AS item
    FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id) AS copy_no FROM txn_rows) t
    LEFT JOIN basket_lines l ON l.transaction_id = t.transaction_id
    LEFT JOIN group_lookup g ON g.group_code = l.group_code
    LEFT JOIN contact_lookup c ON c.card = t.card
    LEFT JOIN outlet_lookup o ON o.terminal_id = t.terminal
    WHERE t.is_purchase
)
SELECT transaction_id,
       max(member) AS member,
       {'id': 1, 'transactionId': transaction_id::VARCHAR} AS gateway,
       max(points) AS points,
       list(item ORDER BY item) AS products,
       list(item ORDER BY item) FILTER (copy_no = 1) AS products_of_one_copy
FROM joined
GROUP BY transaction_id
