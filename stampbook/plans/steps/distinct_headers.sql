SELECT transaction_id, card AS card_no, total_txn_value, transaction_date, merch_ref, form_of_pmt,
       terminal AS terminal_id
FROM purchases
