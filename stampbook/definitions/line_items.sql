-- Every basket line as an exported item.
SELECT transaction_id, group_code,
       {'amount': coalesce(amount, 0),
        'categoryCode': coalesce(group_code::VARCHAR, ''),
        'points': {'standard': coalesce(std_pts, 0), 'bonus': coalesce(bonus_pts, 0)},
        'productCode': coalesce(product_code, 0),
        'quantity': coalesce(qty, 0)} AS item
FROM basket_lines
