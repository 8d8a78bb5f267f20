WITH signups AS (
    SELECT card_id, min(created_at) AS signed_up
    FROM app_members
    WHERE card_id IS NOT NULL
    GROUP BY card_id
    HAVING signed_up::DATE BETWEEN DATE '2024-07-22' AND DATE '2024-10-05'
),
waits AS (
    SELECT card_id, date_trunc('week', signed_up)::DATE AS cohort_week, min(signup_days) AS wait
    FROM signups
    LEFT JOIN qualifying ON card = card_id AND created_at = signed_up
    GROUP BY ALL
)
SELECT cohort_week, day_offset::INTEGER AS day_offset, count(*) AS members,
       count(*) FILTER (wait <= day_offset) AS converted, converted / members AS rate
FROM (SELECT *, unnest(range(31)) AS day_offset FROM waits)
GROUP BY cohort_week, day_offset
