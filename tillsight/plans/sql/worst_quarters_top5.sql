SELECT filter_id,
       (row_number() OVER (PARTITION BY filter_id ORDER BY permille DESC, year, quarter))::INTEGER
           AS position,
       year || ' ' || quarter AS period, bad_days, total_days,
       '⚠️ ' || (permille * 0.1) || '%' AS risk_label
FROM shown_years JOIN outlet_quarters USING (outlet_id, year)
QUALIFY position <= 5
