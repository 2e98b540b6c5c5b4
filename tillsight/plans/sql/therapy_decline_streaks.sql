WITH months AS (
    SELECT outlet_id, therapy, year, month, 12::BIGINT * year + month AS number,
           sum(amount) AS sold, count(*) AS days
    FROM area_sales WHERE amount IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
    GROUP BY ALL
), falls AS (
    SELECT later.*, earlier.sold / earlier.days / 1000 AS from_level,
           later.sold / later.days / 1000 AS to_level,
           later.number - row_number()
               OVER (PARTITION BY later.outlet_id, later.therapy ORDER BY later.number) AS run
    FROM months AS later
    JOIN months AS earlier ON later.outlet_id = earlier.outlet_id
        AND later.therapy = earlier.therapy
                           AND later.number = earlier.number + 1
    WHERE later.sold * earlier.days < earlier.sold * later.days
)
SELECT outlet_id, therapy, arg_min(year, number) AS start_year,
       arg_min(month, number) AS start_month,
       count(*)::INTEGER AS months, max(from_level) AS level_before, min(to_level) AS level_after
FROM falls GROUP BY outlet_id, therapy, run HAVING count(*) >= 3
