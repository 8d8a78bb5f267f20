WITH sales AS (
    SELECT outlet_id, product_code, count(DISTINCT transaction_id) AS baskets,
           sum(coalesce(amount, 0)) AS amount
    FROM sited_purchases
    JOIN basket_lines USING (transaction_id)
    WHERE outlet_id IS NOT NULL AND product_code IS NOT NULL
    GROUP BY ALL
)
SELECT outlet_id,
       (row_number() OVER (PARTITION BY outlet_id ORDER BY baskets DESC, product_code))::INTEGER
           AS position,
       product_code, baskets, amount
FROM sales
QUALIFY position <= 10
