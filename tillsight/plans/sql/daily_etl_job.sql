WITH checks AS (
    SELECT count(*) AS total_records,
           count(*) FILTER (datum IS NULL) AS null_dates,
           count(*) FILTER (total < 0) AS negative_sales,
           count(*) FILTER (total = 0) AS zero_sales_days,
           count(*) - count(DISTINCT (outlet_id, datum)) AS duplicate_dates,
           min(day) AS date_range_start,
           max(day) AS date_range_end,
           round(sum(total) / (10 * count(total)))::BIGINT / 100 AS avg_daily_sales,
           count(*) FILTER (bad) AS underperforming_days,
           CASE WHEN null_dates > 0 THEN 'null_dates' WHEN negative_sales > 0 THEN 'negative_sales'
                WHEN duplicate_dates > 0 THEN 'duplicate_dates'
                WHEN total_records < 100 THEN 'too_few_records' ELSE 'passed' END AS outcome
    FROM flagged
)
SELECT check_name, result,
       CASE WHEN check_name IN ('null_dates', 'negative_sales', 'duplicate_dates')
                THEN if(result = '0', 'PASS', 'FAIL')
            WHEN check_name = 'zero_sales_days' THEN if(result::BIGINT < 10, 'PASS', 'WARN')
            ELSE 'INFO' END AS status,
       outcome
FROM (SELECT COLUMNS(*)::VARCHAR FROM checks)
UNPIVOT INCLUDE NULLS (result FOR check_name IN (COLUMNS(* EXCLUDE (outcome))))
