WITH buyers AS (
    SELECT card AS card_no, (DATE '2024-10-05' - max(partition_dt))::INTEGER AS recency_days,
           count(*) AS frequency,
           sum(round(coalesce(total_txn_value, 0) * 100)::BIGINT)::BIGINT AS spend_cents
    FROM purchases
    WHERE card IS NOT NULL AND partition_dt <= DATE '2024-10-05'
    GROUP BY card
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
