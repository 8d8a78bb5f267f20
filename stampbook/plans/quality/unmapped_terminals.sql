WITH known AS (
    SELECT STRIP(terminal_id) AS terminal,
           regexp_full_match(terminal_id, 'VIRT(0[1-9]|10)') AS is_virtual
    FROM terminals
    WHERE snapshot_date = DATE '2024-10-05'
)
SELECT terminal AS terminal_id,
       CASE
           WHEN terminal IS NULL THEN 'no_id'
           WHEN terminal IN (SELECT terminal FROM listed_chains) THEN 'no_location'
           WHEN terminal IN (SELECT terminal FROM known WHERE NOT is_virtual) THEN 'no_chain'
           WHEN terminal IN (SELECT terminal FROM known) THEN 'excluded'
           ELSE 'unknown'
       END AS reason,
       count(*) AS purchases, sum(coalesce(total_txn_value, 0)) AS amount,
       max(partition_dt) AS last_day
FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM outlet_lookup o WHERE o.terminal_id = p.terminal)
GROUP BY terminal
