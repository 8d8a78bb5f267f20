SELECT transaction_id, member AS "user", gateway, points FROM nested_purchases
