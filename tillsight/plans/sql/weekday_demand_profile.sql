WITH demand AS (
    SELECT DISTINCT outlet_id, therapy, day, amount
    FROM area_sales SEMI JOIN current_days USING (line_id)
    WHERE amount IS NOT NULL
), weeks AS (
    SELECT outlet_id, therapy, sum(amount) AS sold, count(*) AS all_days FROM demand GROUP BY ALL
)
SELECT outlet_id, therapy, dayname(day) AS weekday, count(*) AS days,
       round(sum(amount) / (10 * days))::BIGINT / 100 AS avg_daily_sales,
       round(1000 * sum(amount) * all_days / nullif(sold * days, 0))::BIGINT / 10
           AS demand_index_pct
FROM demand JOIN weeks USING (outlet_id, therapy)
GROUP BY outlet_id, therapy, weekday, sold, all_days
