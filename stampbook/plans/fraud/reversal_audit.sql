SELECT reversal_id, r.partition_dt, amount, purchase_id,
       CASE WHEN p.is_purchase THEN
           round(sum(amount) OVER (PARTITION BY purchase_id ORDER BY r.partition_dt, reversal_id), 2)
       END AS reversed_so_far,
       CASE WHEN purchase_id IS NULL THEN 'unlinked'
            WHEN p.transaction_id IS NULL THEN 'unknown'
            WHEN NOT p.is_purchase THEN 'not_purchase'
            WHEN p.card <> r.card THEN 'other_card'
            WHEN reversed_so_far > p.total_txn_value THEN 'excess'
            ELSE 'ok'
       END AS status
FROM reversals r
LEFT JOIN transactions p ON p.transaction_id = purchase_id
