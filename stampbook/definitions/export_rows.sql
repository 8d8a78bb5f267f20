-- The export of every load day, beside the typed values behind its JSON.
SELECT p.card AS cardId,
       replace(to_json(n.member), '"', '\"') AS "user",
       p.total_txn_value AS amount,
       replace(to_json(n.gateway), '"', '\"') AS gateway,
       p.transaction_date AS issuedAt,
       STRIP(p.merch_ref) AS merchantReference,
       coalesce(o.participant_name, '') AS partner,
       STRIP(p.form_of_pmt) AS paymentMode,
       replace(to_json(n.points), '"', '\"') AS points,
       replace(to_json(n.products), '"', '\"') AS products,
       p.terminal AS terminalId,
       'issue' AS type,
       coalesce(o.latitude, 0) AS latitude,
       coalesce(o.longitude, 0) AS longitude,
       p.partition_dt,
       n AS typed
FROM purchases p
JOIN nested_purchases n ON n.transaction_id = p.transaction_id
LEFT JOIN (SELECT DISTINCT terminal_id, participant_name, latitude, longitude FROM outlet_lookup) o
       ON o.terminal_id = p.terminal
