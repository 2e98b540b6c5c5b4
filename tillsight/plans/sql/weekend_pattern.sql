SELECT year, day_type, round(sum(total) / (10 * count(total)))::BIGINT / 100 AS avg_daily_sales,
       round(max(total) / 10)::BIGINT / 100 AS peak_sales,
       round(min(total) / 10)::BIGINT / 100 AS lowest_sales,
       count(*) AS total_days
FROM sales WHERE year IS NOT NULL GROUP BY ALL
