WITH yearly AS (
    SELECT outlet_id, year, day_type, round(sum(total) / (10 * count(total)))::BIGINT AS mean_cents,
           round(max(total) / 10)::BIGINT AS peak_cents
    FROM sales GROUP BY ALL
)
SELECT *, max(peak_sales) OVER (PARTITION BY filter_id) AS peak_in_range
FROM (SELECT filter_id, day_type,
             round(sum(mean_cents) / count(mean_cents))::BIGINT / 100 AS avg_daily_sales,
             round(sum(peak_cents) / count(peak_cents))::BIGINT / 100 AS peak_sales
      FROM shown_years JOIN yearly USING (outlet_id, year) GROUP BY ALL)
