WITH idle_days AS (
    SELECT outlet_id, day,
           day - (row_number() OVER (PARTITION BY outlet_id ORDER BY day))::INTEGER AS run
    FROM current_days WHERE total = 0
)
SELECT outlet_id, min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS days
FROM idle_days
GROUP BY outlet_id, run HAVING count(*) >= 3
