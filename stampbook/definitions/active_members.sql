-- The cards that bought in the four weeks through 2024-09-07, and what they did in the next four.
SELECT card AS card_no,
       (count(*) FILTER (partition_dt > DATE '2024-09-07') = 0)::INTEGER AS label,
       sum(spend) FILTER (partition_dt <= DATE '2024-09-07') AS past_spend,
       coalesce(sum(spend) FILTER (partition_dt > DATE '2024-09-07'), 0) AS actual_spend
FROM (SELECT *, greatest(coalesce(total_txn_value, 0), 0) AS spend FROM purchases)
WHERE card IS NOT NULL AND partition_dt BETWEEN DATE '2024-08-11' AND DATE '2024-10-05'
GROUP BY card
HAVING past_spend IS NOT NULL
