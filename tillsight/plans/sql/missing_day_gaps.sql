SELECT outlet_id, day + 1 AS first_missing, next_day - 1 AS last_missing,
       (next_day - day - 1)::INTEGER AS missing_days
FROM (SELECT outlet_id, day, lead(day) OVER (PARTITION BY outlet_id ORDER BY day) AS next_day
      FROM current_days)
WHERE next_day > day + 1
