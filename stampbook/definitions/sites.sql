-- The one site of each terminal in each snapshot.
SELECT snapshot_date, terminal, outlet_id, partner_id
FROM chains
QUALIFY row_number() OVER (PARTITION BY snapshot_date, terminal ORDER BY outlet_id, partner_id) = 1
