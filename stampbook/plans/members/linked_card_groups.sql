WITH RECURSIVE holder_rows AS (
    SELECT CARD(card_no) AS card, email, unnest([mobile, mobile_original]) AS mobile FROM cards
    UNION
    SELECT card, email, mobile FROM contact_rows
),
held AS (
    SELECT card, 'email' AS kind,
           translate(STRIP(email), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS value
    FROM holder_rows
    UNION
    SELECT card, 'mobile', regexp_replace(mobile, '[^0-9]', '', 'g') FROM holder_rows
),
personal AS (
    SELECT *
    FROM held
    WHERE card IS NOT NULL AND value <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, value) <= 20
),
links AS (
    SELECT DISTINCT a.card AS one, b.card AS other
    FROM personal a
    JOIN personal b USING (kind, value)
),
reach(card, reached) AS (
    SELECT card, card FROM holder_rows WHERE card IS NOT NULL
    UNION
    SELECT card, other FROM reach JOIN links ON one = reached
)
SELECT card AS card_no, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY card
