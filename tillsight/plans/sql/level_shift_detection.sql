WITH levels AS (
    SELECT outlet_id, year, month, round(sum(total) / (10 * count(*)))::HUGEINT AS cents
    FROM sales WHERE total IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL
), splits AS (
    SELECT *, count(*) OVER earlier AS n1, sum(cents) OVER earlier AS s1,
           count(*) OVER later AS n2, sum(cents) OVER later AS s2,
           sum(cents * cents) OVER (PARTITION BY outlet_id) AS squares
    FROM levels
    WINDOW earlier AS (PARTITION BY outlet_id
                       ORDER BY year, month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY outlet_id
                     ORDER BY year, month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), errors AS (
    SELECT *, squares * n1 * n2 - s1 * s1 * n2 - s2 * s2 * n1 AS scaled_error, n1 * n2 AS scale
    FROM splits WHERE n1 >= 3 AND n2 >= 3 AND n1 + n2 >= 12
)
SELECT outlet_id, year AS shift_year, month AS shift_month, (n1 + n2)::INTEGER AS months,
       s1 / n1 / 100 AS mean_before, s2 / n2 / 100 AS mean_after
FROM errors
QUALIFY row_number() OVER (PARTITION BY outlet_id
                           ORDER BY scaled_error // scale, scaled_error % scale / scale, n1) = 1
