SELECT * FROM extract_records
