SELECT year, month, quarter, round(sum(total) / 10)::HUGEINT / 100 AS monthly_sales,
       round(sum(COLUMNS(['anti_inflammatory', 'analgesics', 'cns_drugs', 'respiratory']))
                 / 10)::HUGEINT / 100,
       count(*) AS trading_days
FROM sales GROUP BY year, month, quarter
