SELECT *, round(1000 * days / sum(days) OVER (PARTITION BY chain_id, year)) / 10 AS share_pct
FROM (SELECT chain_id, year, dominant_therapy, count(*) AS days,
             count(*) - count(total) AS uncertain_days
      FROM sales WHERE year IS NOT NULL GROUP BY ALL)
