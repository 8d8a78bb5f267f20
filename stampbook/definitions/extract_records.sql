-- Each transaction row as a record of the escaped extract.
SELECT transaction_id,
       array_to_string(
           [regexp_replace(coalesce(field, ''), '[,\\\r\n]', '\\\0', 'g')
            FOR field IN [transaction_id::VARCHAR, partition_dt::VARCHAR, card_no, terminal_id,
                          strftime(transaction_date, '%Y-%m-%d %H:%M:%S.%f'), merch_ref,
                          form_of_pmt]],
           ','
       ) AS record
FROM txn
