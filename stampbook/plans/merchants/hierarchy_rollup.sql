WITH RECURSIVE listed AS (
    SELECT participant_id, parent_id
    FROM participants
    WHERE snapshot_date = DATE '2024-10-05' AND participant_id IS NOT NULL
),
reach(node, ancestor) AS (
    SELECT participant_id, participant_id FROM listed
    UNION
    SELECT node, parent_id
    FROM reach
    JOIN listed ON participant_id = ancestor
    WHERE parent_id IN (SELECT participant_id FROM listed)
),
owned AS (
    SELECT owner, transaction_id, total_txn_value
    FROM purchases
    JOIN (
        SELECT STRIP(terminal_id) AS terminal, min(participant_id) AS owner
        FROM terminals
        WHERE snapshot_date = DATE '2024-10-05'
        GROUP BY ALL
    ) USING (terminal)
)
SELECT ancestor AS participant_id, count(transaction_id) FILTER (node = ancestor) AS own_purchases,
       count(transaction_id) AS purchases, coalesce(sum(total_txn_value), 0) AS amount
FROM reach
LEFT JOIN owned ON owner = node
GROUP BY ancestor
