SELECT loaded_at::DATE AS load_date, count(*) AS total_records,
       count(*) FILTER (datum IS NULL) AS null_dates,
       count(*) FILTER (total < 0) AS negative_sales,
       count(*) FILTER (total = 0) AS zero_sales_days,
       count(*) FILTER (sighting > 1) AS duplicate_dates,
       CASE WHEN null_dates + negative_sales + duplicate_dates > 0 THEN 'FAIL'
            WHEN zero_sales_days >= 10 THEN 'WARN'
            ELSE 'PASS' END AS status
FROM (SELECT *, row_number() OVER (PARTITION BY outlet_id, datum ORDER BY loaded_at) AS sighting
      FROM sales)
GROUP BY load_date
