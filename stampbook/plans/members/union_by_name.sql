SELECT 'cards' AS source_table, * FROM cards
UNION ALL BY NAME
SELECT 'contacts' AS source_table, * FROM contacts
UNION ALL BY NAME
SELECT 'app_members' AS source_table, card_id::VARCHAR AS card_no, created_at FROM app_members
