WITH years AS (
    SELECT year, outlet_id, sum(total) AS sold
    FROM sales WHERE year IS NOT NULL GROUP BY ALL HAVING sold > 0
), placed AS (
    SELECT *,
           sum(sold) OVER (PARTITION BY year) AS all_outlets,
           sum(sold) OVER (PARTITION BY year ORDER BY sold DESC) AS with_equals,
           with_equals - sum(sold) OVER (PARTITION BY year, sold) AS larger
    FROM years
)
SELECT year, outlet_id, sold / 1000 AS sales,
       round(1000 * with_equals / all_outlets) / 10 AS cumulative_share_pct,
       CASE WHEN 100 * larger < 80 * all_outlets THEN 'A'
            WHEN 100 * larger < 95 * all_outlets THEN 'B' ELSE 'C' END AS revenue_class
FROM placed
