-- Every contact row that has a card, with the identity under which it is exported.
SELECT *,
       CARD(card_no) AS card,
       coalesce(STRIP(email), STRIP(mobile)) AS user_id,
       CASE WHEN email IS NOT NULL THEN 'email' WHEN mobile IS NOT NULL THEN 'mobile' END
           AS user_type
FROM contacts
WHERE CARD(card_no) IS NOT NULL
