WITH bursts AS (
    SELECT card, transaction_date,
           count(*) OVER (
               PARTITION BY card ORDER BY transaction_date
               RANGE BETWEEN INTERVAL 3600 SECOND PRECEDING AND CURRENT ROW
           ) AS burst
    FROM purchases
    WHERE card IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT card AS card_no, transaction_date::DATE AS alert_day, max(burst) AS peak,
       first(transaction_date ORDER BY burst DESC, transaction_date) AS peak_at,
       count(*) AS purchases
FROM bursts
GROUP BY ALL
HAVING max(burst) >= 5
