SELECT * FROM txn WHERE STRIP(tx_type_code) IN ('0', '4')
