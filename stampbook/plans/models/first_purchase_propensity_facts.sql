SELECT card_id AS card_no,
       CASE WHEN min(created_at) < TIMESTAMP '2024-08-22' THEN 'train' ELSE 'test' END AS split,
       (card_id IN (SELECT card FROM qualifying))::INTEGER AS label
FROM app_members
JOIN holders ON card = card_id
GROUP BY card_id
HAVING min(created_at)::DATE BETWEEN DATE '2024-07-22' AND DATE '2024-09-05'
