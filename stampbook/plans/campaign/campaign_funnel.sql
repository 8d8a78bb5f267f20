WITH signups AS (
    SELECT card_id FROM app_members WHERE created_at >= TIMESTAMP '2024-07-22'
),
stages(stage, stage_name, cards) AS (
    SELECT 1, 'signed_up', count(DISTINCT card_id) FROM signups
    UNION ALL
    SELECT 2, 'has_card', count(DISTINCT card)
    FROM signups JOIN holders ON card = card_id WHERE assign_date IS NOT NULL
    UNION ALL
    SELECT 3, 'purchased', count(DISTINCT card) FROM member_purchases WHERE assign_date IS NOT NULL
    UNION ALL
    SELECT 4, 'in_window', count(DISTINCT card)
    FROM member_purchases WHERE signup_days BETWEEN -2 AND 30 AND card_days BETWEEN -2 AND 30
    UNION ALL
    SELECT 5, 'qualified', count(DISTINCT card) FROM qualifying
)
SELECT *, cards / nullif(max(cards) OVER (), 0) AS share FROM stages
