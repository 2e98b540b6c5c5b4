WITH years AS (
    SELECT *, lag(cents) OVER (ORDER BY year) AS prev_cents
    FROM (SELECT year, round(sum(total) / 10)::HUGEINT AS cents FROM sales WHERE year IS NOT NULL
          GROUP BY year)
    QUALIFY year BETWEEN 2022 AND 2024
), revenues AS (
    SELECT therapy, year, round(sum(amount) / 10)::HUGEINT AS cents
    FROM area_sales WHERE year BETWEEN 2022 AND 2024 AND amount IS NOT NULL GROUP BY ALL
), quarters AS (
    SELECT year, quarter, round(1000 * count(*) FILTER (bad) / count(*)) / 10 AS pct
    FROM flagged WHERE year BETWEEN 2022 AND 2024 GROUP BY ALL
)
SELECT (SELECT year FROM years WHERE cents IS NOT NULL ORDER BY cents DESC, year LIMIT 1)
           AS peak_year,
       (SELECT max(round(1000 * (cents - prev_cents) / nullif(prev_cents, 0)))::BIGINT / 10
        FROM years)
           AS best_yoy_growth_pct,
       (SELECT therapy FROM revenues GROUP BY therapy ORDER BY sum(cents) DESC, therapy LIMIT 1)
           AS top_therapy,
       (SELECT year || ' ' || quarter FROM quarters ORDER BY pct DESC, year, quarter LIMIT 1)
           AS worst_quarter,
       (SELECT max(pct) FROM quarters) AS worst_pct
