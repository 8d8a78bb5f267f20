SELECT transaction_id, to_json(member)::VARCHAR AS "user", to_json(gateway)::VARCHAR AS gateway,
       to_json(points)::VARCHAR AS points
FROM nested_purchases
