WITH months AS (
    SELECT outlet_id, therapy, year, month, 12::BIGINT * year + month AS number, sum(amount) AS sold
    FROM area_sales WHERE total IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12
    GROUP BY ALL
), changes AS (
    SELECT later.*, later.sold - earlier.sold AS change
    FROM months AS later
    JOIN months AS earlier ON later.outlet_id = earlier.outlet_id
        AND later.therapy = earlier.therapy
                           AND later.number = earlier.number + 1
)
SELECT outlet_id, year, month, sum(change) / 1000 AS total_change,
       first(therapy ORDER BY change, place) AS main_driver,
       min(change) / 1000 AS driver_change,
       round(1000 * min(change) / sum(change)) / 10 AS driver_share_pct,
       (count(*) FILTER (change < 0))::INTEGER AS areas_down
FROM changes JOIN areas USING (therapy) GROUP BY outlet_id, year, month HAVING sum(change) < 0
