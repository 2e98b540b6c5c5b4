WITH quarters AS (
    SELECT outlet_id, year, quarter, sum(total) AS sold, count(DISTINCT month) AS months
    FROM sales WHERE total IS NOT NULL AND year IS NOT NULL AND month BETWEEN 1 AND 12 GROUP BY ALL
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY outlet_id, year ORDER BY sold DESC) AS place FROM quarters
    QUALIFY sum(months) OVER (PARTITION BY outlet_id, year) = 12
)
SELECT outlet_id, quarter, count(*)::INTEGER AS years_ranked,
       (count(*) FILTER (place = 1))::INTEGER AS times_first,
       avg(place) AS mean_rank, max(place) = 1 AS always_first
FROM ranked GROUP BY ALL
