WITH days AS (
    SELECT day,
           sum(m01ab) + sum(m01ae) + sum(n02ba) + sum(n02be)
               + sum(n05b) + sum(n05c) + sum(r03) + sum(r06) AS total
    FROM sales WHERE day IS NOT NULL GROUP BY day
), months AS (
    SELECT year(day)::INTEGER AS year, month(day)::INTEGER AS month, 'Q' || quarter(day) AS quarter,
           (100 * round(sum(total), 2))::HUGEINT AS cents, count(*) AS trading_days
    FROM days GROUP BY ALL
)
SELECT year, month, quarter, cents / 100 AS monthly_sales, trading_days,
       prev_cents / 100 AS prev_month_sales,
       round(10000 * (cents - prev_cents) / nullif(prev_cents, 0))::HUGEINT / 100 AS mom_growth_pct,
       CASE WHEN mom_growth_pct < 0 THEN 'Declining' WHEN mom_growth_pct >= 10 THEN 'Strong Growth'
            ELSE 'Stable' END AS mom_trend
FROM (SELECT *, lag(cents) OVER (ORDER BY year, month) AS prev_cents FROM months)
WHERE (SELECT count(*) >= 100 AND count(*) FILTER (total < 0) = 0 FROM days)
