-- Each reversal once, with the purchase of its last link.
SELECT transaction_id AS reversal_id, partition_dt, card,
       abs(coalesce(total_txn_value, 0)) AS amount,
       (
           SELECT purchase_id
           FROM reversal_links l
           WHERE l.reversal_id = t.transaction_id AND purchase_id IS NOT NULL
           ORDER BY recorded_at DESC NULLS LAST, purchase_id DESC
           LIMIT 1
       ) AS purchase_id
FROM transactions t
WHERE STRIP(tx_type_code) = '2'
