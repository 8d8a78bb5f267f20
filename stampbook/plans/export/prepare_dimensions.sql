SELECT 'group' AS lookup, * FROM group_lookup
UNION ALL BY NAME
SELECT 'contact' AS lookup, card AS card_no, email, mobile FROM contact_lookup
UNION ALL BY NAME
SELECT 'outlet' AS lookup, * FROM outlet_lookup
