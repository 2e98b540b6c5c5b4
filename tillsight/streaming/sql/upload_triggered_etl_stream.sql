WITH outlet_runs AS (
    SELECT outlet_id, count(*) AS runs, count(*) FILTER (outcome <> 'passed') AS failed_runs,
           last(file_id ORDER BY uploaded_at, file_id) AS report_file_id
    FROM file_checks GROUP BY outlet_id
), published AS (
    SELECT outlet_id, file_id AS published_file_id, total_records AS published_rows,
           sales::DOUBLE AS published_sales
    FROM file_checks WHERE outcome = 'passed'
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY uploaded_at DESC, file_id DESC) = 1
)
SELECT * FROM outlet_runs LEFT JOIN published USING (outlet_id)
