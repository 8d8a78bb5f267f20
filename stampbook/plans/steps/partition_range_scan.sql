SELECT * FROM txn WHERE partition_dt BETWEEN DATE '2024-07-15' AND DATE '2024-10-05'
