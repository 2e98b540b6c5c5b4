WITH years AS (
    SELECT outlet_id, year::BIGINT AS year, sum(total) AS sold
    FROM sales
    WHERE year IS NOT NULL AND total IS NOT NULL
    GROUP BY ALL
), years_before AS (
    SELECT outlet_id, year + 1 AS year, sold AS sold_before FROM years
)
SELECT year::INTEGER AS year,
       CASE WHEN sold_before IS NULL THEN 'opened' WHEN sold IS NULL THEN 'closed'
            WHEN sold >= sold_before THEN 'grew' ELSE 'shrank' END AS movement,
       count(*) AS outlets,
       coalesce(sum(sold_before), 0) / 1000 AS prev_sales,
       coalesce(sum(sold), 0) / 1000 AS sales,
       sum(coalesce(sold, 0) - coalesce(sold_before, 0)) / 1000 AS change
FROM years FULL JOIN years_before USING (outlet_id, year)
WHERE year IN (SELECT year FROM years INTERSECT SELECT year FROM years_before)
GROUP BY 1, 2
