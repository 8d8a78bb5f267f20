WITH usual AS (
    SELECT product_code, group_code AS usual_group
    FROM basket_lines
    WHERE group_code IS NOT NULL
    GROUP BY product_code, group_code
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY count(*) DESC, group_code) = 1
)
SELECT product_code, usual_group AS group_code, count(*) AS line_count,
       count(*) FILTER (l.group_code IS NULL) AS missing_lines,
       count(*) FILTER (l.group_code <> usual_group) AS conflicting_lines,
       median(amount / nullif(qty, 0)) FILTER (amount > 0 AND qty > 0) AS unit_price
FROM basket_lines l
LEFT JOIN usual USING (product_code)
WHERE product_code IS NOT NULL
GROUP BY product_code, usual_group
