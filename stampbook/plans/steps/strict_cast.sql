SELECT * REPLACE (CARD(card_no) AS card_no)
FROM txn t
WHERE t.card_no IS NULL OR CARD(t.card_no) IS NOT NULL
