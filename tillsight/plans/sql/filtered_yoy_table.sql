SELECT filter_id, year::VARCHAR AS year, cents / 100 AS annual_sales,
       prev_cents / 100 AS prev_year_sales,
       coalesce(if(permille > 0, '📈 +', '📉 ') || (permille * 0.1) || '%', '—') AS growth_label
FROM shown_years JOIN outlet_years USING (outlet_id, year)
