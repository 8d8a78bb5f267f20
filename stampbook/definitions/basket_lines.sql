-- Every basket line with its text read as numbers.
SELECT transaction_id,
       CODE(product_code) AS product_code,
       CODE(group_code) AS group_code,
       qty,
       NUMBER(value) AS amount,
       NUMBER(std_pts) AS std_pts,
       NUMBER(bonus_pts) AS bonus_pts
FROM txn_detail
