WITH days AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS day_no
    FROM contacts
    GROUP BY snapshot_date
),
islands AS (
    SELECT *,
           day_no - row_number() OVER (PARTITION BY card, email, mobile ORDER BY day_no) AS island
    FROM contact_details
    JOIN days USING (snapshot_date)
),
runs AS (
    SELECT card, email, mobile, min(snapshot_date) AS valid_from, max(day_no) AS last_day_no
    FROM islands
    GROUP BY card, email, mobile, island
)
SELECT card AS card_no,
       (row_number() OVER (PARTITION BY card ORDER BY valid_from))::INTEGER AS version,
       email, mobile, valid_from, snapshot_date AS valid_to
FROM runs
LEFT JOIN days ON day_no = last_day_no + 1
