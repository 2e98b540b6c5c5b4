WITH days AS (
    SELECT outlet_id, day, total, max(day) OVER () AS today
    FROM current_days WHERE day <= loaded_at::DATE
), complete_years AS (
    SELECT outlet_id, year(day) AS year FROM days WHERE total IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT month(day)) = 12
), usual AS (
    SELECT days.outlet_id, quarter(day) AS nth, sum(total) AS sold
    FROM days JOIN complete_years c ON c.outlet_id = days.outlet_id AND c.year = year(day)
    GROUP BY ALL
), own AS (
    SELECT *, sum(sold) OVER (PARTITION BY outlet_id) AS whole FROM usual QUALIFY whole > 0
), pooled AS (
    SELECT nth, sum(sold) AS sold, sum(sum(sold)) OVER () AS whole FROM own GROUP BY nth
), trading AS (
    SELECT outlet_id, (year(max(today)) + 1)::INTEGER AS target_year,
           sum(total) FILTER (date_diff('month', day, today) < 12) AS base_sales,
           count(total) FILTER (date_diff('month', day, today) < 12) AS base_days
    FROM days GROUP BY outlet_id HAVING max(today) - max(day) <= 90 AND base_days > 0
), shares AS (
    SELECT trading.*, nth, own.sold IS NOT NULL AS own_pattern,
           coalesce(own.sold, pooled.sold, 1) AS sold, coalesce(own.whole, pooled.whole, 4) AS whole
    FROM trading CROSS JOIN range(1, 5) AS quarters (nth)
    LEFT JOIN own USING (outlet_id, nth) LEFT JOIN pooled USING (nth)
)
SELECT outlet_id, target_year, 'Q' || nth AS quarter, own_pattern,
       round(1000 * sold / whole)::BIGINT / 10 AS share_pct,
       round(round(105 * base_sales * dayofyear(make_date(target_year, 12, 31))
                   / (1000 * base_days))::HUGEINT * sold / whole)::HUGEINT / 100 AS target_sales
FROM shares
