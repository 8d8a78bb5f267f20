SELECT transaction_id, partition_dt, card AS card_no, terminal AS terminal_id, transaction_date,
       total_txn_value, std_points_value, bonus_points_value, STRIP(merch_ref) AS merch_ref,
       STRIP(form_of_pmt) AS form_of_pmt, STRIP(tx_type_code) AS tx_type_code
FROM transactions t
WHERE t.card IS NOT NULL OR t.card_no IS NULL
