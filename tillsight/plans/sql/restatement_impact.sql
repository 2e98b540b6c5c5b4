WITH first_days AS (
    SELECT outlet_id, day, line_id AS first_line, total AS first_total
    FROM sales WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY outlet_id, day ORDER BY loaded_at, line_id) = 1
), months AS (
    SELECT year(day)::INTEGER AS year, month(day)::INTEGER AS month, count(*) AS days,
           count(*) FILTER (line_id <> first_line) AS restated_days,
           round(sum(first_total) / 10)::HUGEINT AS first_cents,
           round(sum(total) / 10)::HUGEINT AS cents
    FROM first_days JOIN current_days USING (outlet_id, day)
    GROUP BY 1, 2
)
SELECT year, month, days, restated_days,
       first_cents / 100 AS first_sales, cents / 100 AS current_sales,
       round(10000 * (cents - first_cents) / nullif(first_cents, 0))::BIGINT / 100 AS change_pct
FROM months
