WITH pairs AS (
    SELECT file_id, outlet_id,
           lag(file_id) OVER (PARTITION BY outlet_id ORDER BY uploaded_at, file_id) AS prev_file_id
    FROM sales_files QUALIFY prev_file_id IS NOT NULL
), days AS (
    SELECT file_id, datum, amounts FROM file_records WHERE datum IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY file_id, datum)
), compared AS (
    SELECT file_id, later.amounts AS later_amounts, earlier.amounts AS earlier_amounts
    FROM days AS later
    FULL JOIN (SELECT pairs.file_id, datum, amounts FROM pairs
               JOIN days ON days.file_id = prev_file_id) AS earlier
    USING (file_id, datum)
)
SELECT file_id, outlet_id, prev_file_id,
       count(later_amounts) FILTER (earlier_amounts IS NULL) AS added_days,
       count(earlier_amounts) FILTER (later_amounts IS NULL) AS removed_days,
       count(*) FILTER (later_amounts::VARCHAR <> earlier_amounts::VARCHAR) AS changed_days,
       count(*) FILTER (later_amounts::VARCHAR = earlier_amounts::VARCHAR) AS same_days
FROM pairs LEFT JOIN compared USING (file_id) GROUP BY ALL
