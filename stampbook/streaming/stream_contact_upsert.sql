SELECT card AS card_no, user_id, user_type, snapshot_date
FROM contact_rows
WHERE user_type IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY card ORDER BY snapshot_date DESC, user_id DESC, user_type DESC
) = 1
