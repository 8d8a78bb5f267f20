WITH cohorts AS (
    SELECT card, date_trunc('week', min(assign_date))::DATE AS cohort_week
    FROM holders
    WHERE card IS NOT NULL
    GROUP BY card
    HAVING min(assign_date) BETWEEN DATE '2024-07-01' AND DATE '2024-10-06'
),
weeks AS (
    SELECT *, unnest(generate_series(0, (DATE '2024-09-30' - cohort_week) // 7))::INTEGER AS week_no
    FROM cohorts
)
SELECT cohort_week, week_no, count(DISTINCT w.card) AS cohort_size,
       count(DISTINCT p.card) AS active, active / cohort_size AS rate
FROM weeks w
LEFT JOIN purchases p
       ON p.card = w.card AND date_trunc('week', transaction_date) = cohort_week + 7 * week_no
GROUP BY cohort_week, week_no
