WITH audiences AS (
    SELECT partner_id, card, count(*) OVER (PARTITION BY partner_id) AS size
    FROM sited_purchases
    WHERE partner_id IS NOT NULL AND card IS NOT NULL
    GROUP BY partner_id, card
)
SELECT a.partner_id AS partner_a, b.partner_id AS partner_b, a.size AS cards_a, b.size AS cards_b,
       count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences a
JOIN audiences b ON a.card = b.card AND a.partner_id < b.partner_id
GROUP BY a.partner_id, b.partner_id, a.size, b.size
