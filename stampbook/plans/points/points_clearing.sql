WITH entries AS (
    SELECT card, transaction_id, partition_dt, partner_id, all_points::DECIMAL(28, 6) AS points,
           STRIP(tx_type_code) = '1' AS is_redemption,
           sum(abs(points)) OVER (
               PARTITION BY card, sign(points) ORDER BY partition_dt, transaction_id
           ) AS high,
           high - abs(points) AS low
    FROM transactions t
    LEFT JOIN sites s ON s.terminal = t.terminal AND s.snapshot_date = DATE '2024-10-05'
    WHERE card IS NOT NULL AND partition_dt <= DATE '2024-10-05'
), funds AS (
    SELECT card, partner_id, true AS funded, low, high FROM entries WHERE points > 0
    UNION ALL
    SELECT card, NULL, false, sum(greatest(points, 0)), sum(abs(points)) FROM entries GROUP BY card
)
SELECT date_trunc('month', partition_dt)::DATE AS month, f.partner_id AS issuer_id,
       r.partner_id AS redeemer_id, funded,
       sum(least(f.high, r.high) - greatest(f.low, r.low))::DOUBLE AS points,
       count(DISTINCT transaction_id) AS redemptions
FROM entries r
JOIN funds f ON f.card = r.card AND f.low < r.high AND r.low < f.high
WHERE r.points < 0 AND is_redemption
GROUP BY ALL
