WITH winners AS (
    SELECT outlet_id, file_id FROM file_checks WHERE outcome = 'passed'
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY uploaded_at DESC, file_id DESC) = 1
), from_rows AS (
    SELECT outlet_id, day, total * 0.001 AS sold FROM sales
    WHERE day IS NOT NULL AND coalesce(total, 0) >= 0
    QUALIFY row_number()
        OVER (PARTITION BY outlet_id, day ORDER BY loaded_at DESC, line_id DESC) = 1
), from_files AS (
    SELECT outlet_id, try_strptime(datum, '%m/%d/%Y')::DATE AS day, total AS sold
    FROM winners JOIN file_records USING (file_id)
    WHERE regexp_full_match(datum, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND datum NOT LIKE '%/0000'
        AND day IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY outlet_id, day)
)
SELECT source, year(day)::INTEGER AS year, month(day)::INTEGER AS month,
       count(DISTINCT outlet_id) AS outlets, count(*) AS days, sum(sold)::DOUBLE AS sales
FROM (SELECT 'rows' AS source, * FROM from_rows
      UNION ALL
      SELECT 'file', * FROM from_files ANTI JOIN from_rows USING (outlet_id, day))
GROUP BY ALL
