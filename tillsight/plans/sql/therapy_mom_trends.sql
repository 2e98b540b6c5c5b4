WITH months AS (
    SELECT chain_id, therapy, year, month, round(sum(amount) / 10)::HUGEINT AS cents
    FROM area_sales WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL
)
SELECT chain_id, therapy, year, month, cents / 100 AS monthly_sales,
       prev_cents / 100 AS prev_month_sales,
       round(10000 * (cents - prev_cents) / nullif(prev_cents, 0))::HUGEINT / 100 AS mom_growth_pct,
       CASE WHEN mom_growth_pct < 0 THEN 'Declining' WHEN mom_growth_pct >= 10 THEN 'Strong Growth'
            ELSE 'Stable' END AS mom_trend
FROM (SELECT *, lag(cents) OVER (PARTITION BY chain_id, therapy ORDER BY year, month) AS prev_cents
      FROM months)
