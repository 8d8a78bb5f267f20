-- Each purchase with its site on the run day, if it has one.
SELECT p.*, s.outlet_id, s.partner_id
FROM purchases p
LEFT JOIN sites s ON s.terminal = p.terminal AND s.snapshot_date = DATE '2024-10-05'
