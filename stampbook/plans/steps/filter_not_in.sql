SELECT STRIP(t.terminal_id) AS terminal_id, participant_id, snapshot_date,
       (SELECT count(*) FROM purchases WHERE terminal = STRIP(t.terminal_id)) AS purchases
FROM terminals t
WHERE snapshot_date = DATE '2024-10-05' AND NOT regexp_full_match(t.terminal_id, 'VIRT(0[1-9]|10)')
