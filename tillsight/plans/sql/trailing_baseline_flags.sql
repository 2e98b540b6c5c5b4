SELECT outlet_id, day, total / 1000 AS total_daily_sales,
       (count(total) OVER recent)::INTEGER AS baseline_days,
       avg(total) OVER recent / 1000 AS baseline,
       CASE WHEN 5 * total * count(total) OVER recent < 4 * sum(total) OVER recent
                THEN 'Underperforming'
            ELSE 'On Track' END AS performance_flag
FROM current_days
WINDOW recent AS (PARTITION BY outlet_id
                  ORDER BY day - DATE '1970-01-01' RANGE BETWEEN 90 PRECEDING AND 1 PRECEDING)
