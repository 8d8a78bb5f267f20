WITH positions AS (
    SELECT outlet_id, radians(latitude) AS lat, radians(longitude) AS lon
    FROM outlets
    WHERE snapshot_date = DATE '2024-10-05'
      AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY latitude, longitude) = 1
),
legs AS (
    SELECT transaction_id, lag(transaction_id) OVER trip AS previous_transaction_id,
           card AS card_no,
           2 * 6371 * asin(sqrt(
               sin((lat - lag(lat) OVER trip) / 2) ** 2
               + cos(lat) * cos(lag(lat) OVER trip) * sin((lon - lag(lon) OVER trip) / 2) ** 2
           )) AS km,
           date_diff('microsecond', lag(transaction_date) OVER trip, transaction_date) / 6e7
               AS minutes
    FROM sited_purchases
    JOIN positions USING (outlet_id)
    WHERE card IS NOT NULL AND transaction_date IS NOT NULL
    WINDOW trip AS (PARTITION BY card ORDER BY transaction_date, transaction_id)
)
SELECT * FROM legs WHERE km > 50 AND km > 200 * minutes / 60
