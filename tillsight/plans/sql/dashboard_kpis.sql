WITH years AS (
    SELECT filter_id, first(year ORDER BY cents DESC, year) FILTER (cents IS NOT NULL) AS peak_year,
           max(permille) / 10 AS best_yoy_growth_pct
    FROM shown_years JOIN outlet_years USING (outlet_id, year) GROUP BY ALL
), revenues AS (
    SELECT filter_id, therapy, sum(cents) AS cents
    FROM shown_years
    JOIN (SELECT outlet_id, year, therapy, round(sum(amount) / 10)::HUGEINT AS cents FROM area_sales
          GROUP BY ALL)
    USING (outlet_id, year)
    GROUP BY ALL
), therapies AS (
    SELECT filter_id, first(therapy ORDER BY cents DESC, therapy) FILTER (cents IS NOT NULL)
               AS top_therapy
    FROM revenues GROUP BY ALL
), quarters AS (
    SELECT filter_id, first(year || ' ' || quarter ORDER BY permille DESC, year, quarter)
               AS worst_quarter,
           max(permille) / 10 AS worst_pct
    FROM shown_years JOIN outlet_quarters USING (outlet_id, year) GROUP BY ALL
)
SELECT * FROM years JOIN therapies USING (filter_id) JOIN quarters USING (filter_id)
