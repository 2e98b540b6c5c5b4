SELECT *, (rank() OVER (PARTITION BY year ORDER BY quarterly_sales DESC NULLS LAST))::INTEGER
           AS rank
FROM (SELECT year, quarter, round(sum(total) / 10)::HUGEINT / 100 AS quarterly_sales
      FROM sales WHERE year IS NOT NULL GROUP BY ALL)
