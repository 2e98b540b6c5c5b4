SELECT ['region_chain', 'region', 'chain', 'portfolio'][grouping(region_name, sales.chain_id) + 1]
           AS level,
       year, region_name, sales.chain_id, count(DISTINCT outlet_id) AS outlets, count(*) AS days,
       round(sum(total) / 10)::HUGEINT / 100 AS sales
FROM sales LEFT JOIN outlets USING (outlet_id)
WHERE year IS NOT NULL GROUP BY year, CUBE (region_name, sales.chain_id)
