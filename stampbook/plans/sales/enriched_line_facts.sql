SELECT transaction_id, partition_dt, card AS card_no, partner_id, outlet_id, product_code,
       group_code, category, sub_category, product_type, qty, amount
FROM sited_purchases
JOIN basket_lines USING (transaction_id)
LEFT JOIN group_labels USING (group_code)
