SELECT * REPLACE (
    nullif(card_no, '') AS card_no,
    nullif(terminal_id, '') AS terminal_id,
    nullif(merch_ref, '') AS merch_ref,
    nullif(form_of_pmt, '') AS form_of_pmt,
    nullif(tx_type_code, '') AS tx_type_code
)
FROM txn
