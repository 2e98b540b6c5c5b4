WITH months AS (
    SELECT year, month, quarter, round(sum(total) / 10)::HUGEINT AS cents,
           cents / 100 AS monthly_sales,
           round(sum(COLUMNS(['anti_inflammatory', 'analgesics', 'cns_drugs', 'respiratory']))
                     / 10)::HUGEINT / 100,
           count(*) AS trading_days
    FROM sales WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY year, month, quarter
)
SELECT * EXCLUDE (cents, prev_cents), prev_cents / 100 AS prev_month_sales,
       round(10000 * (cents - prev_cents) / nullif(prev_cents, 0))::HUGEINT / 100 AS mom_growth_pct,
       CASE WHEN mom_growth_pct < 0 THEN 'Declining' WHEN mom_growth_pct >= 10 THEN 'Strong Growth'
            ELSE 'Stable' END AS mom_trend
FROM (SELECT *, lag(cents) OVER (ORDER BY year, month) AS prev_cents FROM months)
