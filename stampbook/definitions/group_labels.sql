-- One set of labels per product group.
SELECT *
FROM group_lookup
QUALIFY row_number() OVER (
    PARTITION BY group_code
    ORDER BY category NULLS LAST, sub_category NULLS LAST, product_type NULLS LAST
) = 1
