-- Every transaction row, copies included, beside its card, terminal and points.
SELECT *,
       CARD(card_no) AS card,
       STRIP(terminal_id) AS terminal,
       coalesce(STRIP(tx_type_code) IN ('0', '4'), false) AS is_purchase,
       coalesce(std_points_value, 0) + coalesce(bonus_points_value, 0) AS all_points
FROM txn
