SELECT outlet_id, DATE '2024-09-16' + ahead AS forecast_day,
       count(*) FILTER (partition_dt = DATE '2024-09-16' + ahead) AS actual,
       count(*) FILTER (partition_dt = DATE '2024-09-09' + ahead % 7) AS baseline
FROM (SELECT *, unnest(range(14))::INTEGER AS ahead FROM sited_purchases)
WHERE outlet_id IS NOT NULL
GROUP BY outlet_id, ahead
HAVING min(partition_dt) <= DATE '2024-09-15'
