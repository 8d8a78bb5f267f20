SELECT 'cards.parquet' AS target, * FROM cards
UNION ALL
SELECT unnest(['cards.csv', 'cards.csv.gz']), nullif(card_no, ''), assign_date, nullif(mobile, ''),
       nullif(mobile_original, ''), nullif(first_name, ''), nullif(email, '')
FROM cards
