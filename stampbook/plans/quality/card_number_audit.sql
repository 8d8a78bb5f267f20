WITH numbers AS (
    SELECT 'txn' AS source_table, card_no FROM txn
    UNION ALL SELECT 'cards', card_no FROM cards
    UNION ALL SELECT 'contacts', card_no FROM contacts
)
SELECT source_table,
       CASE
           WHEN card_no IS NULL THEN 'null'
           WHEN card IS NULL THEN 'malformed'
           WHEN card_no = card::VARCHAR THEN 'clean'
           ELSE 'repaired'
       END AS status,
       count(*) AS row_count, count(DISTINCT card_no) AS spellings, count(DISTINCT card) AS cards
FROM (SELECT *, CARD(card_no) AS card FROM numbers)
GROUP BY ALL
