SELECT *,
       CASE WHEN email IS NOT NULL THEN 'email' WHEN mobile IS NOT NULL THEN 'mobile' ELSE '' END
           AS user_type
FROM contacts
