WITH cells AS (
    SELECT file_id, record_no, generate_subscripts(fields, 1)::INTEGER AS position,
           unnest(fields) AS field
    FROM file_fields
), counted AS (
    SELECT file_id, position, lower(min(field) FILTER (record_no = 0)) AS column_name,
           count(*) FILTER (record_no > 0 AND field <> '') AS filled,
           count(*) FILTER (record_no > 0 AND regexp_full_match(field, '-?[0-9]+')) AS whole,
           count(*) FILTER (record_no > 0 AND regexp_full_match(field, '-?[0-9]+\.[0-9]+'))
               AS fractional
    FROM cells GROUP BY ALL
)
SELECT file_id, position, column_name,
       CASE WHEN filled = 0 THEN 'string' WHEN whole = filled THEN 'integer'
            WHEN whole + fractional = filled THEN 'double' ELSE 'string' END AS inferred_type,
       filled,
       column_name IN ('datum', 'm01ab', 'm01ae', 'n02ba', 'n02be', 'n05b', 'n05c', 'r03', 'r06',
                       'year', 'month', 'weekday name') AS expected
FROM counted WHERE column_name IS NOT NULL
