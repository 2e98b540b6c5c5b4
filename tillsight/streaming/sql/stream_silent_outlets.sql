SELECT *, (max(last_day) OVER () - last_day)::INTEGER AS silent_days,
       coalesce(max(last_day) OVER () - last_day > 7, true) AS is_silent
FROM (SELECT outlet_id,
             max(loaded_at) AS last_loaded_at,
             max(day) FILTER (day <= loaded_at::DATE) AS last_day
      FROM sales
      GROUP BY outlet_id)
