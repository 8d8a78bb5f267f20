SELECT transaction_id, card AS card_no, partition_dt, row_number() OVER statement AS entry_no,
       all_points AS points, sum(all_points) OVER statement AS balance
FROM transactions
WHERE card IS NOT NULL
WINDOW statement AS (PARTITION BY card ORDER BY partition_dt, transaction_id)
