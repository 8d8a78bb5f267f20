SELECT transaction_id, tx_type_code, 'issue' AS type FROM purchases
