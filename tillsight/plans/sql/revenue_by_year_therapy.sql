SELECT year, therapy, round(sum(amount) / 10)::HUGEINT / 100 AS total_revenue
FROM area_sales WHERE year IS NOT NULL GROUP BY ALL
