-- The combinations of purchase, card row and sign-up that meet the campaign's terms.
SELECT *
FROM member_purchases
WHERE total_txn_value >= 30 AND signup_days BETWEEN -2 AND 30 AND card_days BETWEEN -2 AND 30
