-- The run day's outlet positions, each with the terminals that stand there.
SELECT o.outlet_id, latitude, longitude, partner_id AS participant_id,
       partner_name AS participant_name, outlet_name, terminal AS terminal_id
FROM outlets o
LEFT JOIN listed_chains c ON c.outlet_id = o.outlet_id
WHERE o.snapshot_date = DATE '2024-10-05'
