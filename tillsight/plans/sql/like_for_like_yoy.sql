SELECT later.chain_id, year(later.day)::INTEGER AS year, count(DISTINCT later.outlet_id) AS outlets,
       count(*) AS paired_days, sum(later.total) / 1000 AS sales,
       sum(earlier.total) / 1000 AS prev_sales,
       round(1000 * sum(later.total - earlier.total) / nullif(sum(earlier.total), 0))::BIGINT / 10
           AS growth_pct
FROM current_days AS later
JOIN current_days AS earlier
  ON later.outlet_id = earlier.outlet_id AND year(later.day) = year(earlier.day) + 1
 AND month(later.day) = month(earlier.day) AND day(later.day) = day(earlier.day)
WHERE later.total IS NOT NULL AND earlier.total IS NOT NULL
GROUP BY ALL
