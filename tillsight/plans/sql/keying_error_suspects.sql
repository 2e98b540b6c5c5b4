WITH compared AS (
    SELECT *, sum(amount) OVER code - amount AS others, count(amount) OVER code - 1 AS other_rows
    FROM code_sales
    WINDOW code AS (PARTITION BY outlet_id, product_code)
)
SELECT DISTINCT line_id, outlet_id, datum, product_code,
       amount / 1000 AS amount, others / other_rows / 1000 AS usual_amount
FROM compared
WHERE others > 0 AND other_rows >= 30 AND compared.amount::HUGEINT * other_rows >= 15 * others
