SELECT terminal_id, * EXCLUDE (terminal_id),
       (SELECT count(*) FROM purchases WHERE terminal = o.terminal_id) AS purchases
FROM outlet_lookup o
