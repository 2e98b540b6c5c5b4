SELECT chain_id, quarter,
       round(sum(total) FILTER (year = 2021) / 10)::HUGEINT / 100 AS y2021,
       round(sum(total) FILTER (year = 2022) / 10)::HUGEINT / 100 AS y2022,
       round(sum(total) FILTER (year = 2023) / 10)::HUGEINT / 100 AS y2023,
       round(sum(total) FILTER (year = 2024) / 10)::HUGEINT / 100 AS y2024,
       round(sum(total) FILTER (year = 2025) / 10)::HUGEINT / 100 AS y2025
FROM sales WHERE year BETWEEN 2021 AND 2025 GROUP BY ALL
