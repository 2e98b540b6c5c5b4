WITH codes AS (
    SELECT sale_year AS year, upper(code) AS product_code, sum((1000 * amount)::BIGINT) AS sold,
           count(*) - count(amount) AS null_amounts
    FROM daily_sales
    UNPIVOT INCLUDE NULLS (amount FOR code IN (m01ab, m01ae, n02ba, n02be, n05b, n05c, r03, r06))
    WHERE sale_year IS NOT NULL GROUP BY ALL
)
SELECT year, product_code, therapy, round(sold / 10)::HUGEINT / 100 AS revenue, null_amounts,
       round(1000 * sold / nullif(sum(sold) OVER (PARTITION BY year, therapy), 0))::BIGINT / 10
           AS share_of_therapy_pct
FROM codes LEFT JOIN therapy_map USING (product_code)
