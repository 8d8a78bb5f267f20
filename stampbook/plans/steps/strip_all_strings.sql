SELECT STRIP(card_no) AS card_no, assign_date, STRIP(mobile) AS mobile,
       STRIP(mobile_original) AS mobile_original, STRIP(first_name) AS first_name,
       STRIP(email) AS email
FROM cards
