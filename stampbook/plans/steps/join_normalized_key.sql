SELECT transaction_id, card AS card_no, partition_dt, transaction_date, total_txn_value,
       (SELECT max(assign_date) FROM holders h WHERE h.card = p.card) AS latest_issue,
       (SELECT max(created_at) FROM app_members WHERE card_id = p.card) AS latest_signup
FROM purchases p
