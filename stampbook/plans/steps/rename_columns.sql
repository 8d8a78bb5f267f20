SELECT transaction_id, card AS cardId, total_txn_value AS amount, transaction_date AS issuedAt,
       merch_ref AS merchantReference, form_of_pmt AS paymentMode, terminal AS terminalId
FROM purchases
