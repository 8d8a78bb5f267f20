WITH items AS (
    SELECT transaction_id, product_code, count(*) OVER (PARTITION BY product_code) AS baskets
    FROM purchases
    JOIN basket_lines USING (transaction_id)
    WHERE product_code IS NOT NULL
    GROUP BY transaction_id, product_code
)
SELECT a.product_code AS product_a, b.product_code AS product_b, count(*) AS together,
       count(*) / a.baskets AS confidence,
       confidence / (b.baskets / (SELECT count(DISTINCT transaction_id) FROM items)) AS lift
FROM items a
JOIN items b ON a.transaction_id = b.transaction_id AND a.product_code <> b.product_code
GROUP BY a.product_code, b.product_code, a.baskets, b.baskets
HAVING count(*) >= 5
