WITH means AS (
    SELECT chain_id, year, outlet_id, count(*) AS days,
           round(sum(total) / (10 * count(*)))::BIGINT / 100 AS avg_daily_sales
    FROM sales WHERE chain_id IS NOT NULL AND year IS NOT NULL AND total IS NOT NULL GROUP BY ALL
)
SELECT chain_id, year, outlet_id, chain_name, outlet_name, days, avg_daily_sales,
       (rank() OVER (PARTITION BY chain_id, year ORDER BY avg_daily_sales DESC))::INTEGER AS rank,
       count(*) OVER (PARTITION BY chain_id, year) AS ranked_outlets
FROM means LEFT JOIN chains USING (chain_id)
LEFT JOIN (SELECT outlet_id, outlet_name FROM outlets) USING (outlet_id)
