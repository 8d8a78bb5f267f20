SELECT *, (SELECT count(*) FROM basket_lines l WHERE l.group_code = g.group_code) AS line_count
FROM group_lookup g
