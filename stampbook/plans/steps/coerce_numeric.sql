SELECT column_name, text, count(*) AS line_count, NUMBER(text) AS number
FROM txn_detail
UNPIVOT INCLUDE NULLS (text FOR column_name IN (value, std_pts, bonus_pts))
GROUP BY column_name, text
