SELECT chain_id, year, month, round(sum(total) / 10)::HUGEINT / 100 AS monthly_sales,
       round(sum(COLUMNS(['anti_inflammatory', 'analgesics', 'cns_drugs', 'respiratory']))
                 / 10)::HUGEINT / 100,
       count(*) AS trading_days
FROM (SELECT DISTINCT * FROM sales) GROUP BY chain_id, year, month
