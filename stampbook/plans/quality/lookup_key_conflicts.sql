WITH keyed(source_table, snapshot_date, key_text, variant) AS (
    SELECT 'contacts', snapshot_date, CARD(card_no)::VARCHAR, json_array(email, mobile)
    FROM contacts
    UNION ALL
    SELECT 'terminals', snapshot_date, STRIP(terminal_id), json_array(participant_id)
    FROM terminals
    UNION ALL
    SELECT 'product_groups', snapshot_date, TRUNCATED(group_code)::VARCHAR,
           json_array(category, sub_category, product_type)
    FROM product_groups
    UNION ALL
    SELECT 'participants', snapshot_date, participant_id::VARCHAR,
           json_array(parent_id, description)
    FROM participants
    UNION ALL
    SELECT 'outlets', snapshot_date, outlet_id::VARCHAR, json_array(latitude, longitude)
    FROM outlets
)
SELECT source_table, snapshot_date, key_text, count(*) AS row_count,
       count(DISTINCT variant) AS variants
FROM keyed
WHERE key_text IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
