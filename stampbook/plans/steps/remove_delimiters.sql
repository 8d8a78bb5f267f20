SELECT replace(card_no, ',', '') AS card_no, assign_date,
       replace(COLUMNS('mobile|name|email'), ',', '')
FROM cards
