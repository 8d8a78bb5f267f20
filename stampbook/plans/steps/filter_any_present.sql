SELECT card AS card_no, email, mobile, snapshot_date FROM contact_rows WHERE user_type IS NOT NULL
