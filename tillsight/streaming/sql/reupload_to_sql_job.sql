WITH runs AS (
    SELECT message_id, received_at, file_id
    FROM event_records LEFT JOIN sales_files ON object_key = file_key AND uploaded_at <= received_at
    WHERE position = 1 AND created AND starts_with(file_key, 'raw/')
    QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY uploaded_at DESC, file_id DESC) = 1
), judged AS (
    SELECT *, outcome = 'passed' AND row_number() OVER (
        PARTITION BY outlet_id, outcome ORDER BY received_at DESC, message_id DESC) = 1 AS is_live
    FROM runs LEFT JOIN file_checks USING (file_id)
)
SELECT message_id, file_id, coalesce(outcome, 'no_file') AS outcome,
       if(is_live, total_records, 0) AS live_rows, if(is_live, sales::DOUBLE, NULL) AS live_sales
FROM judged
