SELECT * REPLACE (
    STRIP(card_no) AS card_no,
    STRIP(terminal_id) AS terminal_id,
    STRIP(merch_ref) AS merch_ref,
    STRIP(form_of_pmt) AS form_of_pmt
)
FROM txn
