WITH months AS (
    SELECT outlet_id, year, month, round(sum(total) / 10)::HUGEINT AS cents,
           count(*) AS trading_days
    FROM sales JOIN outlet_checks USING (outlet_id) WHERE first_failure IS NULL GROUP BY ALL
)
SELECT outlet_id, year, month, cents / 100 AS monthly_sales, trading_days,
       prev_cents / 100 AS prev_month_sales,
       round(10000 * (cents - prev_cents) / nullif(prev_cents, 0))::HUGEINT / 100 AS mom_growth_pct,
       CASE WHEN mom_growth_pct < 0 THEN 'Declining' WHEN mom_growth_pct >= 10 THEN 'Strong Growth'
            ELSE 'Stable' END AS mom_trend
FROM (SELECT *, lag(cents) OVER (PARTITION BY outlet_id
                                 ORDER BY year NULLS FIRST, month NULLS FIRST) AS prev_cents
      FROM months)
