WITH snapshots AS (
    SELECT snapshot_date FROM terminals INTERSECT SELECT snapshot_date FROM participants
),
dated AS (
    SELECT transaction_id, terminal,
           (SELECT max(snapshot_date) FROM snapshots
            WHERE snapshot_date <= coalesce(transaction_date::DATE, partition_dt)) AS snapshot_date
    FROM purchases
)
SELECT transaction_id, d.snapshot_date, past.outlet_id, past.partner_id,
       today.partner_id AS current_partner_id,
       coalesce(past.partner_id <> today.partner_id, false) AS moved
FROM dated d
LEFT JOIN sites past ON past.terminal = d.terminal AND past.snapshot_date = d.snapshot_date
LEFT JOIN sites today ON today.terminal = d.terminal AND today.snapshot_date = DATE '2024-10-05'
