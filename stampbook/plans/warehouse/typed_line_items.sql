SELECT transaction_id, CODE(d.product_code) AS product_code, CODE(d.group_code) AS group_code, qty,
       NUMBER(d.value) AS amount, NUMBER(d.std_pts) AS std_pts, NUMBER(d.bonus_pts) AS bonus_pts,
       (d.product_code IS NOT NULL AND CODE(d.product_code) IS NULL)::INTEGER
       + (d.group_code IS NOT NULL AND CODE(d.group_code) IS NULL)::INTEGER
       + (d.value IS NOT NULL AND NUMBER(d.value) IS NULL)::INTEGER
       + (d.std_pts IS NOT NULL AND NUMBER(d.std_pts) IS NULL)::INTEGER
       + (d.bonus_pts IS NOT NULL AND NUMBER(d.bonus_pts) IS NULL)::INTEGER AS bad_fields
FROM txn_detail d
