SELECT outlet_id, check_name, result,
       CASE WHEN check_name IN ('null_dates', 'negative_sales', 'duplicate_dates')
                THEN if(result = '0', 'PASS', 'FAIL')
            WHEN check_name = 'zero_sales_days' THEN if(result::BIGINT < 10, 'PASS', 'WARN')
            ELSE 'INFO' END AS status,
       CASE status WHEN 'PASS' THEN 'green' WHEN 'FAIL' THEN 'red' WHEN 'WARN' THEN 'yellow'
            ELSE 'blue' END AS colour
FROM (SELECT outlet_id, COLUMNS(* EXCLUDE (outlet_id, first_failure))::VARCHAR FROM outlet_checks)
UNPIVOT INCLUDE NULLS (result FOR check_name IN (COLUMNS(* EXCLUDE (outlet_id))))
