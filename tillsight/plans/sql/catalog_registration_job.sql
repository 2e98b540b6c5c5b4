WITH months AS (
    SELECT outlet_id, year, month, sum(total) AS total, count(*) AS days
    FROM sales JOIN outlet_checks USING (outlet_id) WHERE first_failure IS NULL GROUP BY ALL
)
SELECT 'quality_reports' AS table_name, 9 * count(*) AS row_count, count(*) AS outlet_count,
       NULL::DOUBLE AS total_sales
FROM outlet_checks
UNION ALL
SELECT 'daily_enriched', coalesce(sum(days), 0)::BIGINT, count(DISTINCT outlet_id),
       sum(total) / 1000 FROM months
UNION ALL
SELECT unnest(['monthly_summary', 'mom_trends']), count(*), count(DISTINCT outlet_id),
       sum(round(total / 10)::HUGEINT) / 100
FROM months
