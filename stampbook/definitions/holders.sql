-- Every row of cards with its card, and its mobile and name as they are delivered.
SELECT CARD(card_no) AS card, assign_date, STRIP(phone) AS mobile, STRIP(given_name) AS name
FROM (
    SELECT *,
           replace(coalesce(mobile, mobile_original), ',', '') AS phone,
           replace(first_name, ',', '') AS given_name
    FROM cards
)
