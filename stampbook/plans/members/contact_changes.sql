SELECT coalesce(o.card, n.card) AS card_no,
       CASE WHEN o.card IS NULL THEN 'added' WHEN n.card IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       o.email AS old_email, o.mobile AS old_mobile, n.email AS new_email, n.mobile AS new_mobile
FROM (SELECT * FROM contact_details WHERE snapshot_date = DATE '2024-10-04') o
FULL JOIN (SELECT * FROM contact_details WHERE snapshot_date = DATE '2024-10-05') n
       ON n.card = o.card
WHERE o.card IS DISTINCT FROM n.card
   OR o.email IS DISTINCT FROM n.email
   OR o.mobile IS DISTINCT FROM n.mobile
