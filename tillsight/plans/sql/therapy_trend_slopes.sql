SELECT outlet_id, therapy, count(*) AS days, avg(y) / 1000 AS mean_daily_sales,
       (count(*) * sum(x * y) - sum(x) * sum(y)) / (count(*) * sum(x * x) - sum(x) * sum(x))
           / 1000 * 365.25
           AS slope_per_year
FROM (SELECT outlet_id, (day - DATE '1970-01-01')::HUGEINT AS x,
             unnest(['Anti-Inflammatory', 'Analgesics', 'CNS Drugs', 'Respiratory']) AS therapy,
             unnest([anti_inflammatory, analgesics, cns_drugs, respiratory]) AS y
      FROM current_days)
WHERE y IS NOT NULL GROUP BY ALL HAVING count(*) >= 2
