-- Each transaction once.
SELECT DISTINCT * FROM txn_rows
