SELECT transaction_id, replace(to_json(member), '"', '\"') AS "user",
       replace(to_json(gateway), '"', '\"') AS gateway,
       replace(to_json(points), '"', '\"') AS points
FROM nested_purchases
