SELECT transaction_id, card AS card_no, terminal AS terminal_id,
       (SELECT count(*) FROM txn t WHERE t.transaction_id = p.transaction_id) AS copies,
       (SELECT count(*) FROM contact_lookup c WHERE c.card = p.card) AS contact_matches,
       (SELECT count(*) FROM outlet_lookup o WHERE o.terminal_id = p.terminal) AS outlet_matches,
       (
           SELECT count(*) FROM basket_lines l JOIN group_lookup USING (group_code)
           WHERE l.transaction_id = p.transaction_id
       ) AS group_matches
FROM purchases p
