WITH entries AS (
    SELECT *, sum(greatest(-all_points, 0)) OVER (PARTITION BY card) AS spent
    FROM transactions
    WHERE card IS NOT NULL AND partition_dt <= DATE '2024-10-05'
),
months AS (
    SELECT card, date_trunc('month', partition_dt)::DATE AS earn_month, spent,
           sum(all_points) AS earned
    FROM entries
    WHERE all_points > 0
    GROUP BY ALL
)
SELECT card AS card_no, earn_month, earned,
       least(spent, so_far) - least(spent, so_far - earned) AS used, earned - used AS remaining
FROM (SELECT *, sum(earned) OVER (PARTITION BY card ORDER BY earn_month) AS so_far FROM months)
