SELECT outlet_id, file_id, total_records, outcome,
       if(outcome = 'passed', total_records, 0) AS published_rows,
       if(outcome = 'passed', sales::DOUBLE, NULL) AS published_sales
FROM file_checks
QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY uploaded_at DESC, file_id DESC) = 1
