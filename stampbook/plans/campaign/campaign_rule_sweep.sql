WITH variants AS (
    SELECT min_amount, unnest([7, 14, 30, 45]) AS max_days
    FROM unnest([10, 20, 30, 50, 100]) amounts(min_amount)
),
firsts AS (
    SELECT min_amount, max_days, card, arg_min(total_txn_value, transaction_id) AS amount
    FROM variants
    LEFT JOIN member_purchases
           ON total_txn_value >= min_amount
          AND signup_days BETWEEN -2 AND max_days
          AND card_days BETWEEN -2 AND max_days
    GROUP BY ALL
)
SELECT min_amount, max_days, count(card) AS cards, coalesce(sum(amount), 0) AS first_amount
FROM firsts
GROUP BY ALL
