SELECT card_no, email, mobile, snapshot_date FROM contacts
