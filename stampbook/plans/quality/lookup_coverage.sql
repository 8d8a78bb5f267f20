WITH matched AS (
    SELECT partition_dt, p.transaction_id, l.transaction_id IS NOT NULL AS has_line,
           EXISTS (SELECT 1 FROM contact_lookup c WHERE c.card = p.card) AS has_contact,
           EXISTS (SELECT 1 FROM outlet_lookup o WHERE o.terminal_id = p.terminal) AS has_outlet,
           EXISTS (SELECT 1 FROM group_lookup g WHERE g.group_code = l.group_code) AS has_group
    FROM purchases p
    LEFT JOIN basket_lines l ON l.transaction_id = p.transaction_id
)
SELECT partition_dt,
       count(DISTINCT transaction_id) AS purchases,
       count(DISTINCT transaction_id) FILTER (NOT has_contact) AS no_contact,
       count(DISTINCT transaction_id) FILTER (NOT has_outlet) AS no_outlet,
       count(*) FILTER (NOT has_line) AS no_lines,
       count(*) FILTER (has_line) AS line_count,
       count(*) FILTER (has_line AND NOT has_group) AS no_group
FROM matched
GROUP BY partition_dt
