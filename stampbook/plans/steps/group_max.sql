SELECT card AS card_no, user_id AS id, user_type AS type,
       count(*) OVER (PARTITION BY card) AS contact_matches
FROM contact_lookup
QUALIFY row_number() OVER (PARTITION BY card ORDER BY user_id DESC, user_type DESC) = 1
