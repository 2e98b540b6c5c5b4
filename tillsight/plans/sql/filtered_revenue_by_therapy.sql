SELECT filter_id, therapy, coalesce(sum(cents), 0) / 100 AS total_revenue
FROM shown_years
JOIN (SELECT outlet_id, year, therapy, round(sum(amount) / 10)::HUGEINT AS cents FROM area_sales
      GROUP BY ALL)
USING (outlet_id, year)
GROUP BY ALL
