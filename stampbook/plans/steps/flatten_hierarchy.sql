SELECT terminal AS terminal_id, outlet_id, outlet_name, partner_id, partner_name,
       (SELECT count(*) FROM purchases p WHERE p.terminal = c.terminal) AS purchases
FROM chains c
WHERE snapshot_date = DATE '2024-10-05'
