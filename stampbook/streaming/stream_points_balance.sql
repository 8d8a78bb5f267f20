SELECT card AS card_no, sum(greatest(all_points, 0)) AS earned,
       sum(greatest(-all_points, 0)) AS spent, earned - spent AS balance,
       count(*) AS transactions, max(transaction_id) AS last_transaction_id
FROM transactions
WHERE card IS NOT NULL
GROUP BY card
