WITH issued AS (
    SELECT CARD(card_no) AS card, assign_date, nullif(STRIP(first_name), '') AS name,
           coalesce(nullif(STRIP(mobile), ''), nullif(STRIP(mobile_original), '')) AS card_mobile,
           nullif(STRIP(email), '') AS card_email, true AS in_cards
    FROM (SELECT card_no, assign_date, replace(COLUMNS('mobile|name|email'), ',', '') FROM cards)
    QUALIFY row_number() OVER (
        PARTITION BY card
        ORDER BY assign_date DESC NULLS LAST, name DESC NULLS LAST, card_mobile DESC NULLS LAST,
                 card_email DESC NULLS LAST
    ) = 1
),
linked AS (
    SELECT card_id AS card, min(created_at) AS signed_up_at, true AS in_app
    FROM app_members
    GROUP BY card_id
),
reached AS (
    SELECT card, max(nullif(STRIP(email), '')) AS email, max(nullif(STRIP(mobile), '')) AS mobile,
           true AS in_contacts
    FROM (SELECT card, snapshot_date, replace(COLUMNS('mobile|email'), ',', '') FROM contact_rows)
    WHERE snapshot_date = DATE '2024-10-05'
    GROUP BY card
)
SELECT card AS card_no, name, coalesce(email, card_email) AS email,
       coalesce(mobile, card_mobile) AS mobile, assign_date, signed_up_at,
       in_cards IS TRUE AS in_cards, in_app IS TRUE AS in_app, in_contacts IS TRUE AS in_contacts
FROM issued
FULL JOIN linked USING (card)
FULL JOIN reached USING (card)
WHERE card IS NOT NULL
