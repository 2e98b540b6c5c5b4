SELECT outlet_id, year, count(*) FILTER (loaded_at < '2024-01-01') AS rows_before,
       count(*) AS rows_after,
       sum(total) / 1000 AS sales
FROM sales WHERE loaded_at < '2024-01-01' OR year = 2023 GROUP BY ALL
