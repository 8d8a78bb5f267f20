SELECT * EXCLUDE (partition_dt, typed) FROM export_rows WHERE partition_dt = DATE '2024-10-05'
