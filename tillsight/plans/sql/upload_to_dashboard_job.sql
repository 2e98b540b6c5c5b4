WITH announced AS (
    SELECT file_id FROM sales_files
    SEMI JOIN event_records ON created AND file_key = object_key AND event_time = uploaded_at
), published AS (
    SELECT outlet_id, file_id FROM file_checks JOIN announced USING (file_id)
    WHERE outcome = 'passed'
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY uploaded_at DESC, file_id DESC) = 1
)
SELECT year, count(DISTINCT outlet_id) AS outlets, count(*) AS days,
       round(sum(total), 2)::DOUBLE AS annual_sales
FROM published JOIN file_records USING (file_id) WHERE year BETWEEN 1 AND 9999 GROUP BY year
