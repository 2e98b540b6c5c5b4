WITH arrivals AS (
    SELECT chain_id, year(day)::INTEGER AS year, (loaded_at::DATE - day)::INTEGER AS lag
    FROM sales WHERE day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY outlet_id, day ORDER BY loaded_at, line_id) = 1
)
SELECT chain_id, year, count(*) AS days,
       list(lag ORDER BY lag)[(50 * days + 99) // 100] AS median_lag,
       list(lag ORDER BY lag)[(95 * days + 99) // 100] AS p95_lag, max(lag) AS max_lag,
       count(*) FILTER (lag > 30) AS late_days
FROM arrivals GROUP BY chain_id, year
