SELECT outlet_id, day, line_id, total / 1000 AS total_daily_sales, versions, change
FROM current_days
JOIN (SELECT outlet_id, day, count(DISTINCT line_id) AS versions,
             CASE WHEN max(loaded_at) < '2024-01-01' THEN 'kept'
                  WHEN min(loaded_at) >= '2024-01-01' THEN 'inserted'
                  ELSE 'updated' END AS change
      FROM sales GROUP BY ALL) USING (outlet_id, day)
