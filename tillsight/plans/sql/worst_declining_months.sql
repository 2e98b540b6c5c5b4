SELECT filter_id,
       (row_number() OVER (PARTITION BY filter_id ORDER BY permille, year, month))::INTEGER
           AS position,
       year::VARCHAR AS year, strftime(make_date(2000, month, 1), '%b') AS month,
       format('₹{:,.2f}', cents / 100) AS sales_label,
       '📉 ' || (permille * 0.1) || '%' AS change_label
FROM shown_years JOIN outlet_months USING (outlet_id, year)
WHERE permille < 0
QUALIFY position <= 10
