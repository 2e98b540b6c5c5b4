WITH years AS (
    SELECT year, round(sum(total) / 10)::HUGEINT AS cents FROM sales WHERE year IS NOT NULL
    GROUP BY year
)
SELECT year, cents / 100 AS annual_sales, prev_cents / 100 AS prev_year,
       round(1000 * (cents - prev_cents) / nullif(prev_cents, 0))::BIGINT / 10 AS yoy_growth_pct
FROM (SELECT *, lag(cents) OVER (ORDER BY year) AS prev_cents FROM years)
