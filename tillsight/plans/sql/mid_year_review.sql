WITH years AS (
    SELECT outlet_id, year,
           sum(total) FILTER (month <= 6) AS half,
           CASE WHEN count(DISTINCT month) = 12 THEN sum(total) END AS whole
    FROM sales
    WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND total IS NOT NULL
    GROUP BY ALL
    HAVING count(DISTINCT month) FILTER (month <= 6) = 6
)
SELECT outlet_id, later.year,
       round(later.half / 10)::BIGINT / 100 AS first_half_sales,
       round(1000 * (later.half - earlier.half) / earlier.half)::BIGINT / 10 AS growth_pct,
       round(later.half * earlier.whole / (10 * earlier.half))::BIGINT / 100 AS projected_sales,
       round(later.whole / 10)::BIGINT / 100 AS actual_sales,
       growth_pct <= -10 AS needs_review
FROM years AS later JOIN years AS earlier USING (outlet_id)
WHERE later.year::BIGINT - earlier.year = 1 AND earlier.half > 0 AND earlier.whole IS NOT NULL
