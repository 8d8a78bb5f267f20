SELECT (row_number() OVER largest_first)::INTEGER AS position,
       transaction_id, partition_dt, card_no, terminal_id, total_txn_value
FROM transactions
WINDOW largest_first AS (ORDER BY total_txn_value DESC NULLS LAST, transaction_id)
QUALIFY position <= 1000
