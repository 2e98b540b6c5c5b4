WITH gaps AS (
    SELECT DISTINCT outlet_id, product_code, day
    FROM code_sales SEMI JOIN current_days USING (line_id)
    WHERE amount IS NULL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY outlet_id, product_code ORDER BY day) AS position
    FROM gaps
)
SELECT outlet_id, product_code,
       min(day) AS first_day, max(day) AS last_day, count(*)::INTEGER AS days
FROM numbered
GROUP BY outlet_id, product_code, day - position::INTEGER HAVING count(*) >= 7
