WITH RECURSIVE items AS (
    SELECT DISTINCT transaction_id, group_code,
           count(DISTINCT transaction_id) OVER () AS all_baskets
    FROM purchases
    JOIN basket_lines USING (transaction_id)
    WHERE group_code IS NOT NULL
),
occurrences AS (
    SELECT transaction_id, [group_code] AS group_codes, all_baskets,
           count(*) OVER (PARTITION BY group_code) AS baskets
    FROM items
    UNION ALL
    SELECT o.transaction_id, list_append(group_codes, group_code), o.all_baskets,
           count(*) OVER (PARTITION BY group_codes, group_code)
    FROM occurrences o
    JOIN items i ON i.transaction_id = o.transaction_id AND group_code > group_codes[-1]
    WHERE baskets >= 5 AND 1000 * baskets >= o.all_baskets
)
SELECT DISTINCT group_codes, len(group_codes)::INTEGER AS set_size, baskets,
       baskets / all_baskets AS support
FROM occurrences
WHERE baskets >= 5 AND 1000 * baskets >= all_baskets
