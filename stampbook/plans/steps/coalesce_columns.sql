SELECT CARD(c.card_no) AS card_no, assign_date AS registration_date,
       coalesce(mobile, mobile_original) AS mobile, first_name AS name
FROM cards c
