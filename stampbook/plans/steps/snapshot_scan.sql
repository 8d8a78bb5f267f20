SELECT * FROM contacts WHERE snapshot_date = DATE '2024-10-05'
