WITH counted AS (
    SELECT *,
           12::BIGINT * year + month AS month_no,
           4::BIGINT * year + (month - 1) // 3 AS quarter_no
    FROM sales
    WHERE year IS NOT NULL AND month BETWEEN 1 AND 12 AND total IS NOT NULL
), months AS (
    SELECT outlet_id, year, month, month_no, quarter_no, sum(total) AS sold, count(*) AS days
    FROM counted GROUP BY ALL
), quarters AS (
    SELECT outlet_id, quarter_no, sum(total) AS sold, count(*) AS days FROM counted GROUP BY ALL
)
SELECT m.outlet_id, m.year, m.month,
       round(1000 * (m.sold * pm.days - pm.sold * m.days) / (pm.sold * m.days)) / 10
           AS month_change_pct,
       round(1000 * (q.sold * pq.days - pq.sold * q.days) / nullif(pq.sold * q.days, 0))::BIGINT
           / 10 AS quarter_change_pct,
       round(m.sold / (10 * m.days))::BIGINT / 100 AS avg_daily_sales
FROM months AS m
JOIN months AS pm ON pm.outlet_id = m.outlet_id AND pm.month_no = m.month_no - 1
JOIN quarters AS q ON q.outlet_id = m.outlet_id AND q.quarter_no = m.quarter_no
JOIN quarters AS pq ON pq.outlet_id = m.outlet_id AND pq.quarter_no = m.quarter_no - 1
WHERE pm.sold > 0 AND pq.sold > 0 AND month_change_pct <= -20 AND quarter_change_pct >= 0
