SELECT transaction_id, partner_id, month, count(*) OVER stratum AS group_size,
       group_size / least(group_size, 25) AS weight
FROM (SELECT *, date_trunc('month', partition_dt)::DATE AS month FROM sited_purchases)
WINDOW stratum AS (PARTITION BY partner_id, month)
QUALIFY row_number() OVER (stratum ORDER BY sha256(transaction_id::VARCHAR)) <= 25
