-- One pair of stripped details per card and snapshot.
SELECT *
FROM (SELECT card, snapshot_date, STRIP(email) AS email, STRIP(mobile) AS mobile FROM contact_rows)
QUALIFY row_number() OVER (
    PARTITION BY card, snapshot_date ORDER BY email DESC NULLS LAST, mobile DESC NULLS LAST
) = 1
