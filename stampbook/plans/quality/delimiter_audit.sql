WITH cells AS (
    SELECT 'cards' AS source_table, column_name, cell_value
    FROM cards
    UNPIVOT (cell_value FOR column_name IN (card_no, mobile, mobile_original, first_name, email))
    UNION ALL
    SELECT 'contacts', column_name, cell_value
    FROM contacts
    UNPIVOT (cell_value FOR column_name IN (card_no, email, mobile))
    UNION ALL
    SELECT 'txn', column_name, cell_value
    FROM txn
    UNPIVOT (
        cell_value FOR column_name IN (card_no, terminal_id, merch_ref, form_of_pmt, tx_type_code)
    )
)
SELECT source_table, column_name, cell_value, STRIP(bare) AS cleaned_value, count(*) AS occurrences
FROM (SELECT *, replace(cell_value, ',', '') AS bare FROM cells)
WHERE bare <> cell_value
GROUP BY ALL
