SELECT * FROM (
    SELECT 'yoy_growth' AS report, year, 'all' AS item,
           round(sum(total) / 10)::HUGEINT / 100 AS value
    FROM sales GROUP BY year
    UNION ALL
    SELECT 'revenue', year, therapy, round(sum(amount) / 10)::HUGEINT / 100 FROM area_sales
    GROUP BY ALL
    UNION ALL
    (SELECT 'mom', year, month::VARCHAR, round(sum(total) / 10)::HUGEINT / 100
     FROM sales WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY year, month
     ORDER BY year, month OFFSET 1)
    UNION ALL
    SELECT 'quarterly_rank', year, quarter, round(sum(total) / 10)::HUGEINT / 100 FROM sales
    GROUP BY ALL
    UNION ALL
    SELECT 'weekend', year, day_type, round(sum(total) / (10 * count(total)))::BIGINT / 100
    FROM sales GROUP BY ALL
    UNION ALL
    SELECT 'underperformance', year, quarter, count(*) FILTER (bad) FROM flagged GROUP BY ALL
) WHERE year IS NOT NULL
