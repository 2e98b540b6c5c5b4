SELECT outlet_id, 4 - failed - warnings AS passed, failed, warnings, first_failure,
       first_failure IS NULL AS publishable
FROM (SELECT *,
             (null_dates > 0)::INTEGER + (negative_sales > 0)::INTEGER
                 + (duplicate_dates > 0)::INTEGER AS failed,
             (zero_sales_days >= 10)::INTEGER AS warnings
      FROM outlet_checks)
