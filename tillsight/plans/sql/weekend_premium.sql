SELECT outlet_id, round(weekend / (10 * weekend_days))::BIGINT / 100 AS weekend_avg,
       round(weekday / (10 * weekday_days))::BIGINT / 100 AS weekday_avg,
       round(1000 * (weekend * weekday_days - weekday * weekend_days)
                 / nullif(weekday * weekend_days, 0))::BIGINT
           / 10 AS premium_pct
FROM (SELECT outlet_id,
             sum(total) FILTER (day_type = 'Weekend') AS weekend,
             count(total) FILTER (day_type = 'Weekend') AS weekend_days,
             sum(total) FILTER (day_type = 'Weekday') AS weekday,
             count(total) FILTER (day_type = 'Weekday') AS weekday_days
      FROM sales GROUP BY ROLLUP (outlet_id))
