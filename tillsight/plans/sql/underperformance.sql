SELECT year, quarter, count(*) AS total_days, count(*) FILTER (bad) AS bad_days,
       round(1000 * bad_days / total_days) / 10 AS pct_underperforming
FROM flagged WHERE year IS NOT NULL GROUP BY year, quarter
