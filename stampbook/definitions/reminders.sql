-- The new members without a qualifying purchase whose window closes in the week after the run day.
SELECT card AS card_no,
       least(assign_date, created_at::DATE) + 30 AS closes_on,
       (closes_on - DATE '2024-10-05')::INTEGER AS days_left,
       mobile
FROM holders
JOIN app_members ON card_id = card
WHERE assign_date IS NOT NULL
  AND created_at >= TIMESTAMP '2024-07-22'
  AND closes_on BETWEEN DATE '2024-10-06' AND DATE '2024-10-12'
  AND greatest(assign_date, created_at::DATE) <= closes_on + 2
  AND mobile <> ''
  AND card NOT IN (SELECT card FROM qualifying)
QUALIFY row_number() OVER (PARTITION BY card ORDER BY closes_on DESC, mobile) = 1
