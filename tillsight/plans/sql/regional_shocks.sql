WITH months AS (
    SELECT outlet_id, year, month, sum(total) AS sold, count(*) AS days
    FROM sales
    WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND total IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT outlet_id, later.year, month,
           round(1000 * (later.sold * earlier.days - earlier.sold * later.days)
                 / (earlier.sold * later.days)) AS permille
    FROM months AS later JOIN months AS earlier USING (outlet_id, month)
    WHERE later.year::BIGINT - earlier.year = 1 AND earlier.sold > 0
)
SELECT lower(trim(region_name, ' ')) AS region, year, month,
       count(*) AS outlets,
       count(*) FILTER (permille <= -100) AS outlets_down,
       round(1000 * outlets_down / count(*))::BIGINT / 10 AS down_pct,
       count(*) >= 5 AND 2 * outlets_down > count(*) AS is_shock
FROM changes LEFT JOIN outlets USING (outlet_id)
GROUP BY 1, 2, 3
