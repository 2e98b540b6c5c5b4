WITH months AS (
    SELECT year, month, round(sum(total) / 10)::HUGEINT AS cents
    FROM sales WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL
)
SELECT year, month, cents / 100 AS monthly_sales, prev_cents / 100 AS prev_month,
       round(1000 * (cents - prev_cents) / nullif(prev_cents, 0))::BIGINT / 10 AS mom_growth_pct,
       CASE WHEN mom_growth_pct < 0 THEN 'Declining' ELSE 'Growing' END AS trend
FROM (SELECT *, lag(cents) OVER (ORDER BY year, month) AS prev_cents FROM months)
ORDER BY year, month OFFSET 1
