-- The run day's chains, without those of virtual tills.
SELECT *
FROM chains
WHERE snapshot_date = DATE '2024-10-05'
  AND NOT regexp_full_match(stored_terminal, 'VIRT(0[1-9]|10)')
