SELECT outlet_id, year, first(therapy ORDER BY sold DESC, therapy) AS top_therapy,
       max(sold) / 1000 AS top_revenue,
       sum(sold) / 1000 AS total_revenue, round(1000 * max(sold) / sum(sold)) / 10 AS top_share_pct,
       2 * max(sold) > sum(sold) AS at_risk
FROM (SELECT outlet_id, year, therapy, coalesce(sum(amount), 0) AS sold
      FROM area_sales WHERE year IS NOT NULL GROUP BY ALL)
GROUP BY outlet_id, year HAVING sum(sold) > 0
