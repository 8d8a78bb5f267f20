-- Every campaign purchase with every card row and new sign-up of its card.
SELECT p.*, h.assign_date, h.mobile, h.name, a.created_at,
       p.transaction_date::DATE - a.created_at::DATE AS signup_days,
       p.transaction_date::DATE - h.assign_date AS card_days
FROM purchases p
JOIN holders h ON h.card = p.card
JOIN app_members a ON a.card_id = p.card
WHERE p.partition_dt BETWEEN DATE '2024-07-15' AND DATE '2024-10-05'
  AND p.transaction_date >= TIMESTAMP '2024-07-22'
  AND a.created_at >= TIMESTAMP '2024-07-22'
