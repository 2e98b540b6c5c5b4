SELECT line_id, if(datum IS NULL, 'null_date', 'unreadable_date') AS problem, outlet_id, datum,
       NULL::VARCHAR AS expected
FROM sales WHERE day IS NULL
UNION
SELECT line_id, 'wrong_year', outlet_id, datum, year(day)::VARCHAR
FROM sales WHERE day IS NOT NULL AND year IS DISTINCT FROM year(day)
UNION
SELECT line_id, 'wrong_month', outlet_id, datum, month(day)::VARCHAR
FROM sales WHERE day IS NOT NULL AND month IS DISTINCT FROM month(day)
UNION
SELECT line_id, 'wrong_weekday', outlet_id, datum, dayname(day)
FROM sales WHERE day IS NOT NULL AND weekday_name IS DISTINCT FROM dayname(day)
