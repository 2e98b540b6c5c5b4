SELECT therapy, round(revenue / 10)::HUGEINT / 100 AS total_revenue,
       round(1000 * revenue / nullif(sum(revenue) OVER (), 0))::BIGINT / 10 AS share_pct
FROM (SELECT therapy, coalesce(sum(amount), 0) AS revenue FROM areas
      LEFT JOIN area_sales USING (therapy) GROUP BY ALL)
