SELECT *, (known_on - partition_dt)::INTEGER AS days_missed_by
FROM (
    SELECT card AS card_no, transaction_id, partition_dt,
           greatest(created_at::DATE, assign_date) AS known_on
    FROM qualifying
    QUALIFY row_number() OVER (PARTITION BY card ORDER BY transaction_id, known_on) = 1
)
WHERE known_on > partition_dt
