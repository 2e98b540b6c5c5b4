WITH figures (outlet_id, report, year, item, hundredths) AS (
    SELECT outlet_id, 'yoy_growth', year, 'all', round(sum(total) / 10) FROM sales GROUP BY ALL
    UNION ALL
    SELECT outlet_id, 'revenue', year, therapy, round(sum(amount) / 10) FROM area_sales GROUP BY ALL
    UNION ALL
    SELECT outlet_id, 'mom', year, month::VARCHAR, cents
    FROM outlet_months
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY year, month) > 1
    UNION ALL
    SELECT outlet_id, 'quarterly_rank', year, quarter, round(sum(total) / 10)
    FROM sales GROUP BY ALL
    UNION ALL
    SELECT outlet_id, 'weekend', year, day_type, round(sum(total) / (10 * count(total)))
    FROM sales GROUP BY ALL
    UNION ALL
    SELECT outlet_id, 'underperformance', year, quarter, 100 * bad_days FROM outlet_quarters
)
SELECT outlet_id, report, year, item, hundredths::HUGEINT / 100 AS value
FROM figures JOIN outlet_checks USING (outlet_id)
WHERE year IS NOT NULL AND first_failure IS NULL
