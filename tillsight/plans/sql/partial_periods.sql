WITH months AS (
    SELECT outlet_id, last_day(day) AS month_end, sum(total) AS sold, count(total) AS days
    FROM current_days GROUP BY ALL
)
SELECT later.outlet_id, year(later.month_end)::INTEGER AS year,
       month(later.month_end)::INTEGER AS month,
       later.days::INTEGER AS days_reported, day(later.month_end)::INTEGER AS days_in_month,
       days_reported < days_in_month AS is_partial,
       round(later.sold / (10 * later.days))::BIGINT / 100 AS sales_per_day,
       round(1000 * (later.sold * earlier.days - earlier.sold * later.days)
             / nullif(earlier.sold * later.days, 0))::BIGINT / 10 AS per_day_growth_pct
FROM months AS later
LEFT JOIN months AS earlier ON later.outlet_id = earlier.outlet_id
    AND later.month_end = last_day(earlier.month_end + 1)
